"""Ready-made queries over ``<data_dir>/documents.parquet``, each beside the part of it that SQL can state."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from basketloom.llm import bpe, mixing, quality, toxicity
from basketloom.llm.documents import use_small_batches
from basketloom.llm.jaccard_join import jaccard_join
from basketloom.llm.language_model import train_language_model
from basketloom.llm.paragraph_dedup import remove_repeated_paragraphs
from basketloom.llm.secret_scan import SecretLedger
from basketloom.llm.suffix_dedup import remove_repeated_passages
from basketloom.sources.scratch import scratch_path
from basketloom.sources.tables import load_table

_BASE_SECRET_KINDS = ("assign", "access", "hex")

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return load_table(spark, data_dir, "documents")


def _format_secret_spans(secrets: Column) -> Column:
    return concat_ws(
        ",",
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the three base kinds."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    scanned = SecretLedger(spark, scratch_path(spark, "secret-ledger")).scan(docs)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        sha2(_format_secret_spans(filter_by_kind(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_secret_spans(col("secrets")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               text, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
           ),
           lambda value: length(value) >= 8
       )) AS n_assign,
       len(list_filter(regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda value: length(value) >= 16)) AS n_access,
       len(list_filter(regexp_extract_all(text, '[0-9a-f]+'), lambda value: length(value) >= 32)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""


def train_labelled_severity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.SeverityModel:
    """Train a severity model (clean, mild, severe) on the ``toxic`` flags in the ``labels`` table."""
    labels = load_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").cast("int").alias("grade")
    )
    return toxicity.train_severity_model(
        load_documents(spark, data_dir), labels, flag_levels=2
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 to 2, its grade, and whether it is rejected as toxic."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return toxicity.with_severity(
        docs, train_labelled_severity_model(spark, data_dir)
    ).drop("text")


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier paragraphs removed, along with the removed spans."""
    return remove_repeated_paragraphs(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 1, 2 and 3, a word budget equal to the corpus size, and up to 3 epochs."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights((1, 2, 3)), share=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    plan = plan_standard_mix(load_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failed rules, with the results of the base and current policies."""
    ledger = quality.write_ledger(
        load_documents(spark, data_dir), scratch_path(spark, "quality-ledger")
    )
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


QUALITY_MEASUREMENTS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           list_filter(
               string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
),
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT number, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM placed WINDOW onwards AS (PARTITION BY number ORDER BY place)
),
repeats AS (
    SELECT number, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1
),
covered AS (
    SELECT number, count(DISTINCT word) AS words_covered
    FROM (SELECT number, unnest([place, place + 1, place + 2]) AS word FROM repeats) GROUP BY number
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (number)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 90% split. Null ids are also held out."""
    docs = load_documents(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


UNIGRAM_SCORES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_LOWERED_SQL} AS text, coalesce(xor(4294967295, list_reduce(
        flatten(list_transform(
            string_split(CAST(doc_id AS VARCHAR), ''),
            lambda digit: list_transform(range(8), lambda place: (ascii(digit) >> place) & 1)
        )),
        lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)), 4294967295
    )) % 10 = 0, true) AS held_out
    FROM documents
),
tokens AS (SELECT number, doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM texts),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY number, doc_id, held_out
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages of 50 or more words removed, along with the removed spans."""
    return remove_repeated_passages(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(load_documents(spark, data_dir))


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, {_LOWERED_SQL} AS text FROM documents))
),
postings AS (SELECT number, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.number, b.number AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.number != b.number
    GROUP BY a.number, b.number, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(number, doc_id) AS (
    SELECT number, doc_id FROM sets UNION SELECT partner, doc_id FROM reached JOIN links USING (number)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.number = sets.number) AS component_id,
       (SELECT count(*) FROM links WHERE links.number = sets.number) AS n_links
FROM sets
"""


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> bpe.WordTokenizer:
    """Load the word-level tokenizer (49,408 ids) from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.WordTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = load_standard_tokenizer()
    encoded = bpe.encode(load_documents(spark, data_dir), tokenizer).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    return (
        bpe.decode(encoded, tokenizer)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )
