"""Preparing a document corpus for language-model training, from raw documents to token ids.

``run`` applies the stages in order; each writes its result as a Parquet table in the shared folder,
from which the next one starts. All stages but the last keep the columns of ``documents``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm import bpe, contamination, repeats, similarity_join, toxicity
from affectlab.llm.columns import documents, stored


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns, also those named like a column that it adds."""
    own = {c: c if c in ("doc_id", "text") else f"document {c}" for c in docs.columns}
    return judge(docs.withColumnsRenamed(own)).select(*[F.col(f"`{name}`").alias(c) for c, name in own.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, judged by a model trained on ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    return _kept(docs, lambda df: toxicity.score(df, model).where("toxicity < 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document by id of every near-duplicate group (five-word shingles, similarity 0.8)."""
    return similarity_join.keep_first(docs, size=5, percent=80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred earlier in the corpus out of the texts; every document stays."""
    return repeats.rewrite(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _kept(docs, lambda df: contamination.find_passages(df, benchmark).where(F.size("hit_spans") == 0))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian 32-bit integers, with their number.

    ``decoded_sha256`` is the digest of the text that the ids decode to, for comparison with the source.
    """
    both = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), bpe.default_tokenizer())
    return both.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token ids."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
