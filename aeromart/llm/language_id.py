"""Language identification by Bayesian fusion of text evidence and source metadata.

    posterior  =  text likelihood  x  likelihood of the declared language  x  prior of the host

Each text is first scored on its own, giving a probability per language (a soft vote). Aggregated
votes estimate the reliability of each declared language and form a hierarchical prior: corpus,
top-level domain (TLD), domain, then host. A text's own vote is excluded from its prior.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.expressions import bind, null_to_empty
from aeromart.llm.language_model import LanguageModel, language_code
from aeromart.operators.skew import salted_join
from aeromart.sources import materialize, scratch_tables

# Primary language of selected country TLDs. Other TLDs start neutral; all adapt to the corpus.
SUFFIX_LANGUAGES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class FusionConfig:
    """Weights for combining source metadata with text evidence.

    Each level's prior is its own votes plus `smoothing` pseudo-counts, distributed according to
    the parent level. `declared_trust` and `suffix_trust` are the assumed accuracy of a declared
    language and a country TLD before any votes are observed.
    """

    smoothing: float = 10.0
    declared_trust: float = 0.9
    suffix_trust: float = 0.7


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    text: Column,
    carry: list[Column | str],
    declared: Column | None = None,
    host: Column | None = None,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Identify each row's language and materialize the result: the `carry` columns, `language`,
    its posterior `confidence`, and `text_language`, the prediction from the text alone.

    Text that is null, has no letters or matches no language in the model gets a null language and
    confidence 0, regardless of metadata. A null or empty `declared` or `host` is ignored. Ties are
    broken alphabetically. Duplicate rows each contribute a vote, and empty input gives empty
    output. Texts are never truncated, and unreferenced columns are ignored.
    """
    null_string = F.lit(None).cast("string")
    host = F.regexp_replace(
        F.lower(null_string if host is None else host), r"^.*@|\.?(:\d*)?$", ""
    )
    inputs = df.select(
        F.struct(*carry).alias("carried"),
        null_to_empty(text).alias("text"),
        language_code(null_string if declared is None else declared).alias("declared"),
        null_to_empty(host).alias("host"),
    )
    languages = F.lit(model.languages).cast("array<string>")

    def argmax_language(probs: str) -> Column:
        return F.get(
            languages, F.array_position(probs, F.array_max(probs)).cast("int") - 1
        )

    with scratch_tables("language-evidence") as store:
        scored = store(
            model.with_evidence(inputs).withColumn("vote", _softmax(F.col("evidence")))
        )
        priors = _Priors(model.languages, config)
        totals = store(priors.summed(scored, "vote", "host", "declared"))
        corpus_prior = priors.of_corpus(totals)
        by_declared = priors.summed(totals, "vote", "declared").toDF(
            "declared", "declared_votes"
        )
        enriched = salted_join(scored, store(priors.by_host(totals)), ["host"], "left")
        enriched = salted_join(
            enriched, store(by_declared), ["declared"], "left", probe=scored
        )
        predictions = enriched.withColumn(
            "posterior", priors.posterior(corpus_prior)
        ).select(
            "carried.*",
            argmax_language("posterior").alias("language"),
            F.round(F.coalesce(F.array_max("posterior"), F.lit(0.0)), 9).alias(
                "confidence"
            ),
            argmax_language("vote").alias("text_language"),
        )
        return materialize(predictions, "languages")


@dataclass(frozen=True)
class _Priors:
    """Vote totals and the distributions derived from them, as arrays ordered like `languages`."""

    languages: list[str]
    fusion: FusionConfig

    def summed(self, df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        sums = [F.sum(F.get("vote", i)) for i in range(len(self.languages))]
        votes = F.array(*sums).cast("array<double>").alias(output_col)
        return df.dropna(subset="vote").groupBy(*keys).agg(votes)

    def of_corpus(self, totals: DataFrame) -> Column:
        votes = [(vote or 0) + 1 for vote in self.summed(totals, "votes").first().votes]
        return F.lit([vote / sum(votes) for vote in votes]).cast("array<double>")

    def by_host(self, totals: DataFrame) -> DataFrame:
        """Return the TLD-, domain- and host-level vote totals for each host."""
        with_host = totals.filter(F.col("host") != "").withColumns(
            {"suffix": _host_suffix(), "domain": F.substring_index("host", ".", -2)}
        )
        hosts = self.summed(with_host, "host_votes", *_LEVELS)
        for level in ("domain", "suffix"):
            level_totals = self.summed(with_host, f"{level}_votes", level)
            hosts = salted_join(
                hosts, level_totals, [level], probe=with_host, made_from=totals
            )
        return hosts.drop("suffix", "domain")

    def posterior(self, corpus_prior: Column) -> Column:
        suffix_language = F.coalesce(
            *[
                F.when(_host_suffix().isin(*tlds), lang)
                for lang, tlds in SUFFIX_LANGUAGES.items()
            ]
        )
        prior = self._leaning(corpus_prior, suffix_language, self.fusion.suffix_trust)
        for level in _LEVELS:
            prior = self._updated(prior, f"{level}_votes")
        declared_probs = self._leaning(
            corpus_prior, F.col("declared"), self.fusion.declared_trust
        )
        declared_probs = self._updated(declared_probs, "declared_votes")

        # By Bayes' rule, P(declared | lang) is proportional to P(lang | declared) / P(lang).
        likelihood = F.zip_with(
            declared_probs, corpus_prior, lambda p, marginal: p / marginal
        )
        metadata_scores = F.zip_with(prior, likelihood, lambda x, y: F.log(x * y))
        return _softmax(F.zip_with("evidence", metadata_scores, lambda x, y: x + y))

    def _leaning(self, probs: Column, preferred: Column, weight: float) -> Column:
        """Shift `weight` of the probability mass to `preferred`, if it is a known language."""
        languages = F.lit(self.languages).cast("array<string>")

        def interpolate(prob: Column, language: Column) -> Column:
            return (1 - weight) * prob + weight * (language == preferred).cast("int")

        is_known = F.array_contains(languages, preferred)
        return F.when(is_known, F.zip_with(probs, languages, interpolate)).otherwise(
            probs
        )

    def _updated(self, prior: Column, votes_col: str) -> Column:
        """Update the Dirichlet `prior` with `votes_col`, excluding the row's own vote."""
        other_votes = F.zip_with(
            F.coalesce(votes_col, "vote"), "vote", lambda total, v: total - v
        )

        def add_votes(prob: Column, votes: Column) -> Column:
            return self.fusion.smoothing * prob + F.greatest(votes, F.lit(0.0))

        return _normalize(F.zip_with(prior, other_votes, add_votes))


def _host_suffix() -> Column:
    return F.substring_index("host", ".", -1)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return bind(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return bind(
            F.array_max(values), lambda m: F.transform(values, lambda v: F.exp(v - m))
        )

    return _normalize(bind(logits, exponentiate))
