"""Brute-force reference implementations used to verify the Spark operators."""

import csv
import io
import math
import zipfile
from collections.abc import Sequence

import numpy as np

Position = Sequence[float]


def haversine_distance(origin: Position, target: Position) -> float:
    sin_lat, sin_lon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(origin, target)
    )
    haversine = (
        sin_lat**2
        + math.cos(math.radians(origin[0]))
        * math.cos(math.radians(target[0]))
        * sin_lon**2
    )
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def min_mean_distance(positions: Sequence[Position]) -> float:
    """Return the mean distance from ``positions`` to their geometric median, found by iterative grid search."""
    points = np.array([complex(*position) for position in positions])
    steps = np.linspace(-1, 1, 9)
    grid = (steps[:, None] + 1j * steps).ravel()
    best = points.mean()
    radius = np.abs(points - points.mean()).max()
    for _ in range(60):
        candidates = np.append(
            best + grid * radius, points[np.abs(points - best).argmin()]
        )
        best = candidates[np.abs(candidates[:, None] - points).mean(axis=1).argmin()]
        radius = radius * 0.7
    return float(np.abs(points - best).mean())


def unpack_archive(content: bytes) -> dict[str, list[list[str]]] | None:
    """Parse each archive member with Python's CSV reader. Return ``None`` if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
            texts = {
                name: zip_file.read(name).decode("latin-1")
                for name in zip_file.namelist()
            }
    except zipfile.BadZipFile:
        return None
    return {name: parse_csv_records(text) for name, text in texts.items()}


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if record
    ]


def pad_or_truncate(record: Sequence[str], width: int) -> list[str | None]:
    """Pad or truncate a record to ``width`` fields, replacing empty fields with ``None``."""
    return [field or None for field in [*record, *[""] * width][:width]]
