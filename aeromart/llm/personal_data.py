"""Detect personally identifiable information (PII) with regexes and bootstrapped context patterns.

Addresses and numbers in a known format are the seeds. The one or two words preceding any
identifier-like token are its context patterns, and patterns and identifiers form a bipartite graph.
Confidence propagates over the graph iteratively (Agichtein and Gravano, Snowball, 2000): a pattern
is trusted if it mostly precedes PII, and identifiers that follow trusted patterns count as PII in
the next iteration. Each candidate that follows a trusted pattern becomes an `identifier` span.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.expressions import bind, enumerate_char_class
from aeromart.llm.findings import join_findings, row_key
from aeromart.llm.spans import sort_spans, masked, find_matches, span
from aeromart.operators.sizes import is_broadcastable
from aeromart.operators.skew import salted_join
from aeromart.sources import materialize, scratch_tables

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: a Java regex, a literal that every match contains, and a match validator."""

    kind: str
    pattern: str
    needs: str = ""
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, idx: Column) -> Column:
        term = digit.cast("int") * (1 + idx % 2)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def _alphanumeric_char_class(symbols: str) -> str:
    return f"[{enumerate_char_class(string.ascii_letters + string.digits + symbols)}]"


_MAILBOX, _LABEL, _NAME = map(_alphanumeric_char_class, ("._%+-", "-", "._@+-"))

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
SEED_FORMATS = (
    PiiFormat(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}++(?:\.{_LABEL}++)++",
        needs="@",
    ),
    PiiFormat(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", accepts=_is_ip_address
    ),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9]){12,}+", accepts=_is_card_number),
    PiiFormat("phone", r"\+[0-9][ ().0-9-]+[0-9]", needs="+", accepts=_is_phone_number),
)

# A token of six or more characters that contains a digit, an underscore or an at sign.
CANDIDATE_FORMAT = PiiFormat(
    "identifier",
    rf"(?<!{_NAME})(?=[\p{{Alpha}}.+-]*+[0-9_@])[\w@+]{_NAME}{{4,}}\p{{Alnum}}",
)

SEED_KINDS = [pii_format.kind for pii_format in SEED_FORMATS]
KINDS = [*SEED_KINDS, CANDIDATE_FORMAT.kind]

# Every match of every format contains at least one of these characters.
_PREFILTER_PATTERN = f"[{string.digits}_@]"
_WORD = r"\p{L}+"
_LAST_WORDS = r"(?<!\p{L})(?:\p{L}++[^\p{L}\p{N}]{1,4}+){1,2}\z"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern must precede at least `min_identifiers` distinct identifiers, and be followed by an
    identifier in at least `min_slot_share` of its corpus occurrences, which excludes common phrases.
    Its confidence, sum(identifier confidences) / (identifier count + 1), must reach
    `min_confidence`. Seeds have confidence 1. Any other identifier has `decay` times the probability
    that at least one of its trusted patterns is correct, so confidence decays with distance from
    the seeds.
    """

    turns: int = 4
    min_identifiers: int = 3
    min_slot_share: float = 0.25
    min_confidence: float = 0.6
    decay: float = 0.95


class PersonalData:
    """Detect PII in `docs` once, then report or mask it.

    Null and empty texts have no spans, and empty input gives empty output. Each row is evaluated on
    its own text, even when ids are null or duplicated. An identifier counts once towards a
    pattern's support, however often it is repeated. `patterns` lists each trusted `phrase` with its
    `confidence`. Scratch tables store identifier hashes, not raw identifiers. Texts are never
    truncated. Other columns are preserved, whatever their names, unless an output replaces one.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        settings: BootstrapConfig = BootstrapConfig(),
    ):
        self._docs = docs
        self._text_col = text_col
        self._key = row_key(id_col, text_col)
        texts = docs.select(self._key.alias("key"), F.col(text_col).alias("text"))
        with scratch_tables("bootstrapping") as store:
            mentions = store(_extract_mentions(texts))
            graph = _build_pattern_graph(texts, mentions, settings, store)
            trusted_patterns = materialize(
                _find_trusted_patterns(graph, settings, store), "patterns"
            )
            self.patterns = trusted_patterns.select("phrase", "confidence")
            self._spans = materialize(
                _spans(mentions, trusted_patterns), "personal-data"
            )

    def report(self) -> DataFrame:
        """Return every row with its `spans` in text order. Spans of different kinds may overlap."""
        return join_findings(
            self._docs,
            self._key,
            self._spans,
            lambda findings: {"spans": F.coalesce(findings["spans"], F.array())},
        )

    def masked(self) -> DataFrame:
        """Return every row with each PII span in its text replaced by a tag like `[EMAIL]`."""
        text_col = self._text_col
        return join_findings(
            self._docs,
            self._key,
            self._spans,
            lambda findings: {text_col: masked(F.col(text_col), findings["spans"])},
        )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per seed or other candidate: its `span`, `identifier` and preceding `words`."""
    text = F.col("text")

    def find_mentions(pii_format: PiiFormat) -> Column:
        matches = find_matches(text, pii_format.pattern, needs=pii_format.needs)
        return F.transform(
            F.filter(matches, lambda match: pii_format.accepts(match["value"])),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(pii_format is not CANDIDATE_FORMAT).alias("is_seed"),
                span(F.lit(pii_format.kind), match).alias("span"),
                F.xxhash64(match["value"]).alias("identifier"),
                match["lead"].alias("lead"),
            ),
        )

    def drop_duplicate_candidates(sorted_mentions: Column) -> Column:
        def should_keep(mention: Column, idx: Column) -> Column:
            return mention["is_seed"] | ~F.get(sorted_mentions, idx + 1)[
                "start"
            ].eqNullSafe(mention["start"])

        return F.filter(sorted_mentions, should_keep)

    all_mentions = F.sort_array(
        F.concat(*[find_mentions(fmt) for fmt in (*SEED_FORMATS, CANDIDATE_FORMAT)])
    )
    mentions = F.when(
        text.rlike(_PREFILTER_PATTERN), bind(all_mentions, drop_duplicate_candidates)
    )
    words = _tokenize(F.regexp_extract("lead", _LAST_WORDS, 0))
    return texts.select("key", F.inline(mentions)).select(
        "key", "span", "is_seed", "identifier", words.alias("words")
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _explode_context_patterns(mentions: DataFrame) -> DataFrame:
    """Explode each mention into one row for its preceding unigram and one for its preceding bigram."""
    suffixes = F.transform("words", lambda _, idx: F.slice("words", idx + 1, 2))
    return mentions.withColumn("ending", F.explode(suffixes)).withColumns(
        {"pattern": F.xxhash64("ending"), "phrase": F.array_join("ending", " ")}
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapConfig, store: Store
) -> DataFrame:
    """Return pattern-identifier edges for patterns with enough support and specificity."""
    edges = store(
        _explode_context_patterns(mentions)
        .groupBy("pattern", "phrase", "identifier")
        .agg(F.max("is_seed").alias("is_seed"), F.count("*").alias("mentions"))
    )
    supported_patterns = store(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("identifiers"), F.sum("mentions").alias("mentions"))
        .filter(F.col("identifiers") >= settings.min_identifiers)
    )
    specific_patterns = store(
        _with_occurrence_counts(supported_patterns, texts)
        .filter(F.col("mentions") >= settings.min_slot_share * F.col("occurrences"))
        .select("pattern")
    )
    return store(salted_join(edges, specific_patterns, ["pattern"], "left_semi"))


def _with_occurrence_counts(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each pattern's occurrence count in the corpus, regardless of what follows it."""
    words = texts.select(_tokenize(F.col("text")).alias("words"))
    tokens = words.select("words", F.posexplode_outer("words").alias("at", "word"))
    bigram_hash = F.when(
        F.col("at") > 0, F.xxhash64(F.get("words", F.col("at") - 1), "word")
    )
    ngrams = tokens.select(
        F.stack(F.lit(2), F.xxhash64("word"), bigram_hash).alias("pattern")
    )
    if is_broadcastable(patterns):
        ngrams = ngrams.join(F.broadcast(patterns), "pattern", "left_semi")
    return (
        ngrams.groupBy("pattern")
        .agg(F.count("*").alias("occurrences"))
        .join(patterns, "pattern")
    )


def _find_trusted_patterns(
    graph: DataFrame, settings: BootstrapConfig, store: Store
) -> DataFrame:
    """Propagate confidence until it stops increasing, for at most `settings.turns` iterations."""

    def score_patterns(edges: DataFrame) -> DataFrame:
        belief = F.when(F.col("is_seed"), 1.0).otherwise(
            F.coalesce("belief", F.lit(0.0))
        )
        confidence = F.round(F.sum(belief) / (F.count("*") + 1), 9).alias("confidence")
        scored = edges.groupBy("pattern", "phrase").agg(confidence)
        return store(scored.filter(F.col("confidence") >= settings.min_confidence))

    def score_identifiers(trusted_patterns: DataFrame) -> DataFrame:
        belief = settings.decay * (1 - F.product(1 - F.col("confidence")))
        trusted_edges = salted_join(graph, trusted_patterns.drop("phrase"), ["pattern"])
        return store(trusted_edges.groupBy("identifier").agg(belief.alias("belief")))

    trusted_patterns, total = (
        score_patterns(graph.withColumn("belief", F.lit(0.0))),
        0.0,
    )
    for _ in range(settings.turns - 1):
        previous_total = total
        total = trusted_patterns.agg(F.sum("confidence")).first()[0] or 0.0
        if total <= previous_total:
            break
        beliefs = score_identifiers(trusted_patterns)
        trusted_patterns = score_patterns(
            salted_join(graph, beliefs, ["identifier"], "left")
        )
    return trusted_patterns


def _spans(mentions: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    candidates = _explode_context_patterns(mentions.filter(~F.col("is_seed"))).select(
        "key", "span", "pattern"
    )
    learned_spans = salted_join(
        candidates, trusted_patterns.select("pattern"), ["pattern"], "left_semi"
    )
    all_spans = (
        mentions.filter("is_seed")
        .select("key", "span")
        .union(learned_spans.select("key", "span"))
    )
    return all_spans.groupBy("key").agg(
        sort_spans(F.collect_set("span"), KINDS).alias("spans")
    )
