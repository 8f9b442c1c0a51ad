"""Jobs that run each corpus operator with production settings on a table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from halfstar.llm import (
    context_tree,
    language,
    likelihood,
    merkle,
    mixing,
    pii,
    quality,
    url_filter,
)
from halfstar.llm.kd_search import exact_top_k
from halfstar.llm.packing import pack_best_fit
from halfstar.llm.pii_examples import generate_synthetic_examples
from halfstar.llm.pii_patterns import PATTERN_KINDS
from halfstar.llm.prefix_forest import approximate_neighbours
from halfstar.llm.simhash import near_duplicate_groups
from halfstar.llm.site_templates import extract_main_text
from halfstar.llm.tokens import tokenize_into_pieces
from halfstar.llm.url_filter import ALLOW, BLOCK, DomainRule
from halfstar.llm.whitening import fit_whitening, compute_moments
from halfstar.operators.joins import lookup
from halfstar.session import run_concurrently
from halfstar.sources.datasets import dataset_path
from halfstar.storage.scratch import materialize, resolve_output_folder, tidies_up

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    DomainRule("org", "/", ALLOW),
    DomainRule("example.org", "/es/", BLOCK),
    DomainRule("example.org", "/en/1", BLOCK),
    DomainRule("com", "/fr/", ALLOW),
    DomainRule("com", "/de/", BLOCK),
)
WHITENED_COMPONENTS = 32
DOC_ID_PATH_PATTERN = r"/([0-9]{1,18})(\.html|/)?$"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(dataset_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine neighbours for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top ten inner products for each embedding whose id is divisible by 100.

    Each component x is quantised to floor(1024 * x).
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10, scale=1024
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token training sequences, splitting only longer documents."""
    return build_sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each piece of ``docs``, replacing token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(checksummed, SEQUENCE_TOKENS)


@tidies_up
def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a byte-level context-tree model and a word unigram baseline.

    Both are trained on four fifths of the documents. ``score`` and ``base_score`` are log10
    probabilities; ``bits_per_byte`` is comparable across texts and takes extreme values for junk.
    """
    docs = _read_documents_with_holdout(spark, data_dir, folds=5, held_out=1).drop(
        "lang"
    )
    is_train = ~col("held_out")
    tree_model, unigram_model = run_concurrently(
        spark,
        lambda: context_tree.fit_context_tree(docs, is_train),
        lambda: likelihood.fit_unigrams(docs, is_train),
    )
    return likelihood.score_texts(
        docs, {"tree": tree_model, "words": unigram_model}
    ).select(
        "doc_id",
        "held_out",
        col("words.n_units").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(unigram_model.n_learned).cast("long").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("tree.log10_p").alias("score"),
        context_tree.bits_per_byte(col("tree")).alias("bits_per_byte"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles differ by at most two bits."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


@tidies_up
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every text with a model trained on two thirds of the documents."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=3, held_out=1)
    network = language.train_language_network(docs.filter(~col("held_out")))
    return language.identify_languages(docs, network).drop("text", "lang")


@tidies_up
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every text with a model trained on three quarters of the labels."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=4, held_out=2)
    scored = docs.select(
        "doc_id", "held_out", fit_quality_scorer(spark, data_dir).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def fit_quality_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Train a quality model on the non-holdout labels and return a column that scores ``text``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(folds=4, fold=2)
    )
    return quality.quality_score(quality.train_quality_model(docs, labels))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus, with source weights cycling through 5, 2 and 1.

    No source is used for more than two epochs.
    """
    plan = mix_plan(read_corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


@tidies_up
def mix_plan(docs: DataFrame) -> DataFrame:
    """Compute how many words the production mix takes from each document in ``docs``."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_SCALE, MAX_EPOCHS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every text as comma-separated ``kind:start:end`` entries.

    The counts and ``base_sha256`` cover only the fixed patterns, so they are stable when the
    tagger is retrained. ``spans`` also includes the spans found by the tagger.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, pii.train_tagger(generate_synthetic_examples(spark))
    )
    pattern_spans = col("pattern_spans")
    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(concat(pattern_spans, array_sort("tagged_spans"))).alias("spans"),
    )


@tidies_up
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to rules mined from labels.

    Pages are joined to labels on the document id at the end of the URL path. A URL is a block
    example if its document is labelled toxic or low quality, and an allow example if it is
    labelled as neither.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    flagged = bool_or((col("quality") == 0) | (col("toxic") == 1))
    verdicts = materialize(
        labels.agg(when(flagged, BLOCK).when(~flagged, ALLOW).alias("verdict"))
    )
    doc_id = regexp_extract(url_filter.url_path(), DOC_ID_PATH_PATTERN, 1).try_cast(
        "long"
    )
    labelled = lookup(
        pages.select("url", doc_id.alias("doc_id")), verdicts, ["doc_id"], "inner"
    )
    classified = url_filter.judge_urls(
        pages, URL_RULES, url_filter.mine_rules(labelled)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate repeated across its site."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "template_chars"
    )


@tidies_up
def dataset_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Merkle ``manifest`` of all documents and return an inclusion proof for each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaves = docs.select(
        "doc_id", "source", _document_leaf_digest("text").alias("leaf")
    )
    manifest = merkle.build_manifest(leaves).save(
        f"{resolve_output_folder(spark, out_dir)}/manifest"
    )
    return manifest.prove(manifest.leaves).withColumn(
        "root", lit(manifest.root).cast("string")
    )


@tidies_up
def audit_received_texts(docs: DataFrame) -> DataFrame:
    """Verify each ``received_text`` against the Merkle manifest of the original documents.

    A row is ``verified`` if the root recomputed from the received text's leaf digest and the row's
    inclusion proof matches the manifest root.
    """
    changed_leaf = when(
        ~col("received_text").eqNullSafe(docs.text),
        _document_leaf_digest("received_text"),
    )
    digests = _document_leaf_digest("text").alias("leaf"), changed_leaf.alias(
        "changed_leaf"
    )
    manifest = merkle.build_manifest(docs.select("doc_id", "source", *digests))
    roots = manifest.prove(
        manifest.leaves.select("doc_id", "address", "changed_leaf")
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        merkle.proof_digest("proof").alias("proof_sha256"),
        merkle.compute_root_from_proof(coalesce("changed_leaf", "leaf"), "proof").alias(
            "folded_root"
        ),
    )
    return roots.withColumn("verified", col("folded_root") == col("root"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Reduce embeddings to their top principal components, uncorrelated and with unit variance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings.withColumn(
        "embedding", fit_whitening(embeddings, components).whitened()
    )


@tidies_up
def whitening_report(
    codes: DataFrame, components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Whiten integer embeddings and return diagnostics, one row per valid vector and ``component``.

    ``n`` is the number of vectors fitted, and ``deviation`` is a vector's squared distance from
    their mean, times n². ``explained`` is the component's explained variance ratio.
    ``identity_error`` is recomputed from all the ``whitened`` values.
    """
    model = fit_whitening(codes, components)
    columns = model.fitted.deviation().alias("deviation"), model.whitened().alias(
        "embedding"
    )
    whitened = materialize(codes.select("vec_id", *columns))
    return whitened.select(
        "*", posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained().tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(compute_moments(whitened).identity_error()).alias("identity_error"),
    )


def _document_leaf_digest(text_col: str) -> Column:
    return merkle.leaf_digest("doc_id", "source", "lang", "n_chars", text_col)


def _in_fold(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. A null ``doc_id`` belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _read_documents_with_holdout(
    spark: SparkSession, data_dir: str, folds: int, held_out: int
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", _in_fold(folds, held_out).alias("held_out"), "text", "lang"
    )
