"""Run one corpus job over a folder of Parquet tables and store its result."""

import argparse
from collections.abc import Sequence

from firmatlas.llm import jobs
from firmatlas.session import build_session
from firmatlas.sources.outputs import write_output

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_verdicts,
    jobs.licence_labels,
    jobs.simhash_duplicates,
    jobs.embedding_duplicates,
    jobs.bpe_round_trip,
    jobs.mixture_pieces,
    jobs.training_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by ``argv``, which defaults to the command-line arguments."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m firmatlas.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet files"
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="folder in which the job gets a subfolder of its own",
    )
    args = parser.parse_args(argv)
    job = jobs_by_name[args.job]
    job_dir = f"{args.output_dir}/{args.job}"
    job_kwargs = {"output": job_dir} if job is jobs.training_shards else {}
    write_output(
        job(build_session(), args.data_dir, **job_kwargs), job_dir, "result"
    ).show()


if __name__ == "__main__":
    main()
