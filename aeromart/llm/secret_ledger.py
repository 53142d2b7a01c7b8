"""Incremental secret scanning across every version of every file.

Each text is a blob, content-addressed by its SHA-256. The ledger records which rule versions have
scanned each blob and the offsets of their matches; it never stores text or secrets. A scan processes
only the (blob, rule version) pairs missing from the ledger, then joins the findings to every path
of the blob.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm.expressions import null_to_empty
from aeromart.llm.spans import sort_spans, find_matches, span
from aeromart.operators.sizes import is_broadcastable
from aeromart.operators.skew import salted_join
from aeromart.sources import ScratchTable, materialize
from aeromart.sources.filesystem import Location

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, span: struct<kind: string, start: int, end: int>>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose match is a finding if capture `group` has at least `min_length` characters.

    `needs` is a literal that every match contains, used as a prefilter to skip other texts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    needs: str = ""

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def findings(self, text: Column) -> Column:
        matches = find_matches(text, self.pattern, self.group, self.needs)
        return F.transform(
            F.filter(
                matches, lambda match: F.length(match["value"]) >= self.min_length
            ),
            lambda match: F.struct(
                F.lit(self.version).alias("rule_version"),
                span(F.lit(self.kind), match).alias("span"),
            ),
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20, needs="AKIA"),
    SecretRule("hex", "[0123456789abcdef]{24,}"),
)

# Credentials in standard formats: PEM keys, JSON web tokens, bearer tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
        needs="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", needs="eyJ"
    ),
    SecretRule("bearer", r"Bearer [\w.~+/=-]{20,}", needs="Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", needs="://"),
)


class SecretLedger:
    """An append-only scan history, stored as Parquet in `folder`.

    Each row stores rule versions together with their findings, so partial output from an
    interrupted scan is still valid and duplicate rows from concurrent scans are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        """Return the ledger, with one row per blob per scan that processed it."""
        if not Location(self._spark, self._folder).exists():
            return self._spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self,
        file_versions: DataFrame,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
        text_col: str = "text",
    ) -> DataFrame:
        """Return every row of `file_versions` with its `blob` and secret `spans` instead of its text.

        Other columns, such as path and commit, are passed through and may be null or duplicated.
        Spans are sorted by offset, then by the order of `rules`; ledger findings from other rules
        are excluded. Null text is treated as empty, and empty input gives empty output. Texts are
        never truncated. Existing `blob` or `spans` columns are replaced.
        """
        if not rules:
            raise ValueError("a scan needs at least one rule")
        text = null_to_empty(text_col).alias("text")
        blob = F.unhex(F.sha2(text, 256)).alias("blob")
        passthrough_cols = file_versions.drop(text_col, "blob", "spans").columns
        path = F.struct(
            F.lit(0), *[file_versions[f"`{name}`"] for name in passthrough_cols]
        ).alias("path")
        paths = materialize(file_versions.select(blob, path), "blob-paths")

        with ScratchTable(self._unseen(paths, rules), "unseen-blobs") as unseen:
            if n_unseen := unseen.count():
                use_broadcast = 2 * n_unseen < paths.count() and is_broadcastable(
                    unseen
                )
                self._record(
                    _deduplicate_unseen_blobs(
                        file_versions.select(blob, text), unseen, use_broadcast
                    ),
                    rules,
                )

        paths_with_spans = salted_join(
            paths, materialize(self._spans(rules), "secrets"), ["blob"], "left"
        )
        return paths_with_spans.select(
            *[F.col("path")[name].alias(name) for name in passthrough_cols],
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("spans", F.array()).alias("spans"),
        )

    def _unseen(self, paths: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs not yet scanned by all `rules`, each with its missing `rule_versions`."""
        scanned = self.entries().groupBy("blob")
        scanned = scanned.agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        missing = F.array_except(F.lit(_versions(rules)), F.coalesce("seen", F.array()))
        blobs = paths.select("blob").distinct().join(scanned, "blob", "left")
        return blobs.select("blob", missing.alias("rule_versions")).filter(
            F.size(missing) > 0
        )

    def _record(self, pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> None:
        def apply_if_pending(rule: SecretRule) -> Column:
            is_pending = F.array_contains("rule_versions", rule.version)
            return F.when(is_pending, rule.findings(F.col("text"))).otherwise(F.array())

        findings = F.concat(*[apply_if_pending(rule) for rule in rules]).alias(
            "findings"
        )
        pending_blobs.select("blob", "rule_versions", findings).write.mode(
            "append"
        ).parquet(self._folder)

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        spans = sort_spans(F.collect_set("span"), [rule.kind for rule in rules])
        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .filter(F.col("rule_version").isin(_versions(rules)))
            .groupBy("blob")
            .agg(spans.alias("spans"))
        )


def _deduplicate_unseen_blobs(
    texts: DataFrame, unseen: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return one text per unseen blob. The broadcast join avoids shuffling already scanned texts."""
    if use_broadcast:
        return texts.join(F.broadcast(unseen), "blob").dropDuplicates(["blob"])
    return texts.dropDuplicates(["blob"]).join(unseen, "blob")


def _versions(rules: Sequence[SecretRule]) -> list[str]:
    return [rule.version for rule in rules]
