"""Incrementally scan every version of every file for credentials.

Texts are content-addressed by SHA-256, and each distinct text is a *blob*. A ledger records the rule versions each
blob has been scanned with and their findings. A scan processes only the (blob, rule version) pairs missing from the
ledger, then joins the findings back to all rows containing the blob, regardless of path or revision.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
)

from basketloom.llm.documents import text_digest, sanitized_text
from basketloom.operators.common.skew import lookup
from basketloom.operators.common.tuning import prefilter_by_keys, split_by_key_filter
from basketloom.settings import PAIR_BUCKET_ROWS
from basketloom.sources.files import exists
from basketloom.sources.scratch import dropping_shuffle_files, materialize

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string,start:bigint,end:bigint>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    Bump ``version`` whenever a rule changes, otherwise blobs already in the ledger keep their stale findings.
    A ``portable`` pattern has the same semantics in RE2, which filters out non-matching texts many times faster.
    """

    kind: str
    version: int
    pattern: str
    min_length: int = 1
    group: int = 0
    portable: bool = False

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def suspects(self, texts: pa.Array) -> Sequence[int]:
        """Return the indices of the texts that may contain a match."""
        if not self.portable:
            return range(len(texts))
        return pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist()

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Assignments to credential-like names, cloud access keys, long hexadecimal keys, and common published token formats.
RULES = (
    SecretRule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        portable=True,
    ),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", min_length=16, portable=True),
    SecretRule("hex", 1, r"[0-9a-f]{32,}", portable=True),
    SecretRule(
        "private_key",
        1,
        r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]{0,32}PRIVATE KEY-----)?",
        portable=True,
    ),
    SecretRule("forge_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}", portable=True),
    SecretRule("chat_token", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}", portable=True),
    # A bare JWT header matches with an empty group and is discarded, which avoids rescanning from each "eyJ" in it.
    SecretRule("web_token", 2, r"eyJ[\w-]{8,}+(\.eyJ[\w-]{8,}+\.[\w-]{8,}+|)", group=1),
    SecretRule("url_login", 2, r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


def _scan_blobs(
    rules: dict[str, SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, pending_rules = batch["text"].to_pylist(), batch["rules"].to_numpy(
            zero_copy_only=False
        )
        pending_rules = list(map(set, pending_rules))
        findings = [[] for _ in texts]
        for key, rule in rules.items():
            for row in rule.suspects(batch["text"]):
                if key in pending_rules[row]:
                    findings[row] += [(key, *span) for span in rule.spans(texts[row])]
        yield batch.select(["blob", "rules"]).append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


class SecretLedger:
    """An append-only Parquet table of scan results at ``path``. It stores hashes and offsets, never the secrets.

    Each row is self-contained, so interrupted or concurrent scans cannot leave the ledger inconsistent.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError(
                "Give at least one rule, and only one version of each kind"
            )
        self.spark = spark
        self.path = path
        self.rules = {rule.key: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return ``(blob, rules, findings)`` with one row per scan of a blob."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and add ``secrets`` to every row of ``versions``, which only requires a ``text`` column.

        ``secrets`` is an array of ``(kind, start, end)`` with code point offsets (end exclusive), sorted by start and
        then by rule order. Spans of different kinds may overlap. The array is empty for clean, empty and null texts;
        duplicate rows each get the same array.
        """
        blobs = versions.select(
            text_digest(sanitized_text()).alias("blob"), sanitized_text().alias("text")
        )
        blob_counts = materialize(
            blobs.groupBy("blob").agg(count("*").alias("uses")), "blobs"
        )
        self._scan_unseen(blobs, blob_counts)
        # Include heavily duplicated blobs even if they are clean, so the join can spread these hot keys across tasks.
        needs_lookup = isnotnull("secrets") | (
            col("uses") > PAIR_BUCKET_ROWS.get(self.spark)
        )
        blob_secrets = materialize(
            blob_counts.join(self._secrets(), "blob", "left").where(needs_lookup),
            "secrets",
        )
        rows = versions.drop("secrets").select(
            text_digest(sanitized_text()).alias("blob"), struct("*").alias("row")
        )
        return lookup(
            rows, blob_secrets, ["blob"], "left", uses="uses", wide=True
        ).select("row.*", coalesce("secrets", array()).alias("secrets"))

    def _scan_unseen(self, blobs: DataFrame, blob_counts: DataFrame) -> None:
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        missing = array_except(lit(list(self.rules)), coalesce("seen", array()))
        is_new_unique = (col("uses") == 1) & isnull("seen")
        plan = blob_counts.join(seen, "blob", "left").select(
            "blob", missing.alias("rules"), is_new_unique.alias("plain")
        )
        plan = materialize(plan, "unseen")
        unseen = plan.where(size("rules") > 0).select("blob", "rules")
        if unseen.isEmpty():
            return
        # New blobs without duplicates are scanned in their input partition. Only the other texts need a shuffle.
        repeated_keys = plan.where("NOT plain").select("blob")
        to_shuffle, in_place = split_by_key_filter(blobs, repeated_keys)
        pending = materialize(split_by_key_filter(unseen, repeated_keys)[0], "pending")
        texts = in_place.withColumn("rules", lit(list(self.rules)))
        if not pending.isEmpty():
            deduped = (
                prefilter_by_keys(to_shuffle, pending.select("blob"))
                .dropDuplicates(["blob"])
                .join(pending, "blob")
            )
            texts = texts.unionByName(deduped)
        with dropping_shuffle_files(self.spark):
            texts.mapInArrow(
                partial(_scan_blobs, self.rules), _LEDGER_SCHEMA
            ).write.mode("append").parquet(self.path)

    def _secrets(self) -> DataFrame:
        """Return ``(blob, secrets)`` for the blobs that have findings under the current rule versions."""
        kinds = lit([rule.kind for rule in self.rules.values()])

        def to_secret(span: Column) -> Column:
            kind = element_at(kinds, span["place"])
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn(
                "place", array_position(lit(list(self.rules)), col("rule")).cast("int")
            )
            .where("place > 0")
            .groupBy("blob")
            .agg(
                transform(
                    sort_array(collect_set(struct("start", "place", "end"))), to_secret
                ).alias("secrets")
            )
        )


def redact_secrets(scanned: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` in each ``text`` with ``marker``, merging overlapping spans. Null texts stay null."""

    def redact(text: str, secrets: list[dict]) -> str:
        segments, offset = [], 0
        for secret in secrets:
            if secret["start"] >= offset:
                segments.append(text[offset : secret["start"]])
            offset = max(offset, secret["end"])
        return marker.join([*segments, text[offset:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        has_secrets = pc.greater(secrets.value_lengths().fill_null(0), 0)
        redacted = map(
            redact,
            texts.filter(has_secrets).to_pylist(),
            secrets.filter(has_secrets).to_pylist(),
        )
        return pc.replace_with_mask(
            texts, has_secrets, pa.array(list(redacted), texts.type)
        )

    return scanned.withColumn("text", redact_udf(make_valid_utf8("text"), "secrets"))
