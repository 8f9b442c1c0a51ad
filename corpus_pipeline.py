"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, whatever their names. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from halfstar.llm import jobs, mixing, pii, simhash
from halfstar.llm.pii_examples import generate_synthetic_examples
from halfstar.storage.scratch import materialize, tidies_up


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    The score depends only on the full text, so duplicate rows get the same result. The threshold
    is inclusive. Null text is scored as empty, and long text is processed in chunks. If there are
    no labels, all documents are rejected.
    """
    return docs.filter(jobs.fit_quality_scorer(spark, sf_dir) >= jobs.MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id (nulls last) in each group.

    Identical rows collapse to one. Null, empty and blank texts form a single group, so one of them
    is kept. Long text is hashed in chunks.
    """
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders.

    All rows are kept, including duplicates, and null or empty text is unchanged. Long text is
    scanned in chunks. Overlapping matches are merged into one placeholder.
    """
    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    return _refresh_char_count(docs.withColumn("text", pii.redact_text(tagger)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to reach each source's target word count.

    A document sampled twice yields two rows with the same id, and duplicate rows count separately.
    A null source is treated like any other. Null texts and texts without words are dropped. Only
    the one truncated text per source is split into words, regardless of its length.
    """
    return _refresh_char_count(mixing.apply_mix(docs, jobs.mix_plan(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, a position in a training sequence.

    Null or empty text encodes to just the end token, and null ids are kept. Long text is encoded
    incrementally. Chunks of equal length are placed in ascending id order. Other columns are
    ignored.
    """
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


@tidies_up
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists and is an int or bigint."""
    dtype = dict(docs.dtypes).get("n_chars")
    is_integer = dtype in ("int", "bigint")
    return (
        docs.withColumn("n_chars", length("text").cast(dtype)) if is_integer else docs
    )
