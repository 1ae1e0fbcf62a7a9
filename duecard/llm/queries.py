"""Jobs that run each corpus operator on a folder of tables with its production settings.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label),
each stored as `NAME.parquet`.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.llm.byte_pairs import BytePairCodec, encode_and_decode
from duecard.llm.contamination import mark_contaminated, split_questions_and_answers
from duecard.llm.exact_copies import mark_copies
from duecard.llm.filter_audit import audit_filters
from duecard.llm.html_text import extract_text
from duecard.llm.languages import identify_languages, train_language_model
from duecard.llm.line_chunks import remove_duplicate_chunks
from duecard.llm.near_copies import cluster_near_duplicates
from duecard.llm.pseudonyms import pseudonymize
from duecard.llm.quality_rules import RULES, evaluate_quality_rules
from duecard.llm.token_files import TextEncoder, read_token_files, write_token_files
from duecard.llm.toxicity import SeverityModel, score_severity, train_severity_model
from duecard.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from duecard.llm.vector_codes import compress_vectors
from duecard.operators.keyed import skew_join, with_group_aggregates
from duecard.session import apply_tuning_defaults
from duecard.sources.library import table_path
from duecard.sources.scratch import scratch_path

_log = logging.getLogger(__name__)

# Spark config key for the pseudonymization secret, and the publicly known fallback used for trial runs.
SECRET_CONF_KEY = "spark.duecard.surrogates.secret"
_DEMO_SECRET = "trial run"

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2

# Toxicity labels are binary, so toxic texts are split into this many grades by amount of abusive content.
TOXIC_GRADES = 3

# Single-letter codes for the quality rules in audit output.
RULE_LETTERS = dict(zip("ABCDE", RULES, strict=True))

# URL allowlist and blocklist rules.
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Apply the session tuning defaults and read a table from `folder`."""
    return apply_tuning_defaults(spark).read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, folder).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_corpus_table(spark, folder, "pages")).select(
        "page_id", "url", "title", "text"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_corpus_table(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    return mark_contaminated(docs, read_benchmark_items(spark, folder)).drop("text")


def packed_token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token files, then read back each document's offset, length and checksum."""
    output_path = scratch_path(spark, "tokens")
    encoder = TextEncoder(_vocabulary(tokenizer_dir, WORD_TOKENIZER), by_word=True)
    write_token_files(
        read_corpus_table(spark, folder), output_path, encoder, END_OF_DOCUMENT
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one that is kept among its exact duplicates."""
    return mark_copies(read_corpus_table(spark, folder))


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    return compute_round_trip_digests(
        read_corpus_table(spark, folder), tokenizer_dir
    ).drop("ids")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans."""
    key = spark.conf.get(SECRET_CONF_KEY, _DEMO_SECRET)
    if key == _DEMO_SECRET:
        _log.warning(
            "%s is not set, so anyone can recompute these surrogates", SECRET_CONF_KEY
        )
    return pseudonymize(
        read_corpus_table(spark, folder).select("doc_id", "text"), key.encode()
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3, and whether it is toxic."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    return score_severity(docs, build_severity_model(spark, folder)).drop("text")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and report the lines removed from each document."""
    return remove_duplicate_chunks(
        read_corpus_table(spark, folder).select("doc_id", "text")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit what each of the five quality rules removes per source, at each step of all 120 rule orderings."""
    failures = evaluate_quality_rules(read_corpus_table(spark, folder), "source")
    labels = read_corpus_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    audit = audit_filters(
        skew_join(failures, labels, "doc_id"),
        {letter: F.col(rule) for letter, rule in RULE_LETTERS.items()},
        part=F.coalesce("source", F.lit("")),
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each valid embedding to a four-byte code and report the error per vector and per label."""
    compressed = compress_vectors(
        read_corpus_table(spark, folder, "embeddings").select(
            "vec_id", "embedding", "label"
        )
    )
    # Wrap the label in a struct so that null labels compare equal.
    codes = compressed.rows.selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "struct(label) AS label"
    )
    with_label_error = with_group_aggregates(
        codes, "label", "vec_id", label_error=F.sum("error")
    )
    fingerprint = F.lit(compressed.fingerprint()).alias("codebooks_sha256")
    return with_label_error.select(
        "vec_id", "code", "error", "label_error", fingerprint
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule. Unmatched URLs are allowed."""
    rule_map = F.create_map(
        *(F.lit(value) for rule in URL_RULES.items() for value in rule)
    )
    rules = spark.range(0, 1, 1, 1).select(F.explode(rule_map).alias("url", "verdict"))
    return apply_url_rules(
        read_corpus_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def read_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_questions_and_answers(read_corpus_table(spark, folder, "benchmark"))


def build_severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train the toxicity model on the labelled documents in `folder`."""
    labels = read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return train_severity_model(read_corpus_table(spark, folder), labels, TOXIC_GRADES)


def compute_round_trip_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, ids) for each document."""
    codec = BytePairCodec.from_file(_vocabulary(tokenizer_dir, BYTE_PAIR_RANKS))
    return encode_and_decode(docs, codec).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _vocabulary(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
