"""Predefined corpus jobs. Each takes a Spark session and a folder of Parquet tables, and returns its full result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, lpad

from firmatlas.llm.byte_bpe import ByteBpe
from firmatlas.llm.embedding_dedup import cluster_embeddings
from firmatlas.llm.licences import scan_licences
from firmatlas.llm.packing import pack_mixture
from firmatlas.llm.quality import evaluate_quality
from firmatlas.llm.simhash import cluster_by_simhash
from firmatlas.llm.tagging import Tagger
from firmatlas.llm.tokens import load_json_tokenizer, vocabulary_path
from firmatlas.llm.toxicity import fit_on_documents, toxicity
from firmatlas.llm.training_order import write_training_order
from firmatlas.sources.tables import read_table
from firmatlas.storage import new_scratch_path

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_EOS_ID = 2


def training_shards(
    spark: SparkSession, folder: str, output: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write ``documents`` as shuffled binary shards under ``output`` (default: scratch) and return their index."""
    tokenizer = ByteBpe.from_file(vocabulary_path(BYTE_BPE_RANKS_FILE)).tokenizer
    output_path = (
        f"{output}/shards-{key}" if output else new_scratch_path(spark, "shards")
    )
    return write_training_order(
        _read_input_table(spark, folder, "documents"),
        tokenizer,
        tokenizer.vocabulary_size,
        output_path,
        key,
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all ``documents``, returning digests of the token ids and decoded bytes for auditing."""
    codec = ByteBpe.from_file(vocabulary_path(BYTE_BPE_RANKS_FILE))
    round_tripped = _read_input_table(spark, folder, "documents").select(
        "doc_id", codec.round_trip(col("text")).alias("coded")
    )
    return round_tripped.selectExpr(
        "doc_id",
        "octet_length(coded.ids) div 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ``embeddings`` that share a label and are linked by a cosine similarity of at least 0.98."""
    return cluster_embeddings(
        _read_input_table(spark, folder, "embeddings"), threshold=0.98
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ``documents`` linked by a SimHash Hamming distance of at most 4, returning fingerprints as hex."""
    clusters = cluster_by_simhash(
        _read_input_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics for all ``documents`` and flag whether each is typical prose for its language and source."""
    return evaluate_quality(_read_input_table(spark, folder, "documents"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences mentioned in each of the ``documents``."""
    return scan_licences(_read_input_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity score and toxic spans of all ``documents``. A fifth are ``held_out`` from training."""
    prediction = toxicity(col("text"), train_toxicity_tagger(spark, folder)).alias(
        "verdict"
    )
    scored = _read_input_table(spark, folder, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), prediction
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "verdict.score",
        "int(verdict.score >= 0.5) AS predicted",
        "verdict.spans",
    )


def mixture_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each piece of the ``documents`` after packing; see :func:`build_packing_plan`."""
    return build_packing_plan(_read_input_table(spark, folder, "documents"))


def train_toxicity_tagger(spark: SparkSession, folder: str) -> Tagger:
    """Train a tagger on the folder's ``labels``, excluding the held-out split."""
    return fit_on_documents(
        _read_input_table(spark, folder, "documents"),
        _read_input_table(spark, folder, "labels").filter(~_is_held_out()),
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Pack documents into 4096-token windows that each match the source mixture, with a CRC for each piece."""
    tokenizer = load_json_tokenizer(
        vocabulary_path(WORD_TOKENIZER_FILE), word_local=True
    )
    return pack_mixture(documents, tokenizer, PACKING_EOS_ID, window=4096).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 5 = 0")


def _read_input_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_table(spark, f"{folder}/{table_name}.parquet")
