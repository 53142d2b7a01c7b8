"""Classify URLs with allow/block rules, falling back to a per-host tree of path templates.

A template matches many paths. `{n}` matches any number and `{id}` any long hexadecimal identifier.
`*` matches any segment too rare among its siblings to be a static part of the site. `~news` groups
`news` with siblings that have a similar label distribution, and `**` matches everything beyond the
tree's maximum depth.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.expressions import ascii_lower, bind
from aeromart.llm.web import extract_host, extract_path, visible_text
from aeromart.operators.skew import salted_join
from aeromart.sources import materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# URL keywords that indicate a gambling, pharmacy spam, adult or advertising site.
SPAM_WORDS = (
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_HEXADECIMAL_NAME = r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_NODE_KEYS = ["host", "template"]
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building the template tree and blocking templates.

    A segment needs `min_support` URLs to stay literal, and a branch needs that many labels to be
    merged. Branches are similar if their bad-label rates differ by at most `max_z` standard errors.
    A template's purity is its bad-label rate, smoothed towards the host's purity with `smoothing`
    pseudo-counts. Host purity is smoothed towards the crawl's purity in the same way. Templates
    with a purity of at least `reject_from` are blocked.
    """

    depth: int = 6
    min_support: int = 5
    max_z: float = 2.0
    smoothing: float = 5.0
    reject_from: float = 0.7


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` to every row of `pages`.

    `is_bad` is the label, or null for unlabelled rows. The longest matching rule sets the verdict,
    with ties going to the earlier rule. If no rule matches, high-purity templates are blocked.

    Null and malformed URLs get an empty host and path and are classified as one group. Duplicate
    rows are counted and preserved. If there are no labels, every purity is 0. Empty input yields
    no rows. URLs may be any length. Existing columns named like the added ones are overwritten.
    """
    url = F.col(url_col)
    key_cols = [
        extract_host(url).alias("host"),
        _path_shape(extract_path(url), settings.depth).alias("shape"),
    ]
    templates = path_templates(
        pages.select(*key_cols, is_bad.alias("is_bad")), settings
    )
    keyed_pages = pages.select(
        *key_cols, extract_path(url).alias("path"), F.struct("*").alias("page")
    )
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(F.col("purity") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    classified = salted_join(keyed_pages, templates, ["host", "shape"]).withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], template_verdict)}
    )
    added_cols = ["host", "path", "rule", "verdict", "template", "purity"]
    passthrough_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return classified.select(*passthrough_cols, *added_cols)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    rule_matches = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def weak_label(url: Column, html: Column, rules: Sequence[UrlRule] = ()) -> Column:
    """Return a heuristic `is_bad` label for unlabelled crawls, or null if undetermined.

    A matching rule takes precedence. Otherwise a page is bad if its URL contains a spam keyword,
    or if more than 10% of its visible text consists of symbols that are rare in prose.
    """
    is_blocked = (
        longest_matching_rule(extract_host(url), extract_path(url), rules)["verdict"]
        == BLOCK
    )
    is_spam = ascii_lower(url).rlike(f"(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    has_high_symbol_ratio = bind(
        visible_text(html),
        lambda text: F.length(F.regexp_replace(text, r"[!#$%&*|]+", ""))
        < 0.9 * F.length(text),
    )
    return F.coalesce(is_blocked, is_spam | has_high_symbol_ratio)


def path_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute and materialize `template` and `purity` per `host` and `shape` from `is_bad` labels.

    The tree is built level by level from counts aggregated per shape, not from individual URLs.
    """
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    with scratch_tables("url-tree") as store:
        shapes = store(shapes.withColumn("template", F.lit("")))
        crawl_stats = shapes.agg(
            F.max(F.size("shape")).alias("depth"), *_sum_counts()
        ).first()
        for level in range(crawl_stats.depth or 0):
            shapes = shapes.withColumn("segment", F.get("shape", level))
            shapes = store(
                _extend_templates(
                    shapes, store(_build_branches(shapes, settings)), settings
                )
            )
        crawl_purity = (
            crawl_stats.bad / (crawl_stats.labelled + settings.smoothing)
            if crawl_stats.labelled
            else 0.0
        )
        leaves = store(shapes.groupBy(_NODE_KEYS).agg(*_sum_counts()))
        purities = _compute_purities(leaves, crawl_purity, settings.smoothing)
        scored_shapes = salted_join(shapes, purities, _NODE_KEYS, made_from=leaves)
        return materialize(
            scored_shapes.select("host", "shape", "template", "purity"), "url-templates"
        )


def _path_shape(path: Column, depth: int) -> Column:
    """Split a path into segments, replacing hex ids, numbers and excess depth with placeholders."""
    normalized = F.regexp_replace(
        F.regexp_replace(path, _HEXADECIMAL_NAME, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.slice(F.split(normalized, "/", depth + 2), 2, depth + 1)
    return F.transform(
        segments, lambda segment, index: F.when(index < depth, segment).otherwise("**")
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _build_branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Aggregate label counts for each node's children, grouping rare segments under a wildcard."""
    children = (
        shapes.dropna(subset="segment")
        .groupBy(*_NODE_KEYS, "segment")
        .agg(*_sum_counts())
    )
    branch_segment = F.when(
        F.col("urls") >= settings.min_support, F.col("segment")
    ).otherwise(WILDCARD)
    branches = children.groupBy(*_NODE_KEYS, branch_segment.alias("segment")).agg(
        *_sum_counts()
    )
    return branches.select(
        *_NODE_KEYS, "segment", F.struct("labelled", "segment", "bad").alias("own")
    )


def _extend_templates(
    shapes: DataFrame, branches: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Append the next segment to each template, merging with the most-labelled sibling if similar."""
    nodes = branches.groupBy(_NODE_KEYS).agg(
        F.max("own").alias("main"),
        F.max(F.when(F.col("segment") == WILDCARD, F.col("own"))).alias("wildcard"),
        F.count("*").alias("siblings"),
    )
    joined = salted_join(shapes, nodes, _NODE_KEYS, "left", made_from=branches)
    joined = salted_join(
        joined, branches, [*_NODE_KEYS, "segment"], "left", probe=shapes
    )
    branch = F.coalesce("own", "wildcard")
    main_branch = F.col("main")
    should_merge = (F.col("siblings") > 1) & _have_similar_proportions(
        branch, main_branch, settings
    )
    next_segment = F.when(
        should_merge, F.concat(F.lit("~"), main_branch["segment"])
    ).otherwise(branch["segment"])
    template = F.concat_ws(
        "/", "template", F.when(F.col("segment").isNotNull(), next_segment)
    )
    return joined.select("host", "shape", *_COUNT_COLUMNS, template.alias("template"))


def _have_similar_proportions(
    branch: Column, main_branch: Column, settings: TreeSettings
) -> Column:
    """Compare bad-label rates with a two-proportion z-test; false if `branch` has too few labels."""
    pooled_rate = (branch["bad"] + main_branch["bad"]) / (
        branch["labelled"] + main_branch["labelled"]
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / branch["labelled"] + 1 / main_branch["labelled"])
    )
    rate_diff = F.abs(
        branch["bad"] / branch["labelled"]
        - main_branch["bad"] / main_branch["labelled"]
    )
    has_support = branch["labelled"] >= max(1, settings.min_support)
    return F.when(has_support, rate_diff <= settings.max_z * std_error).otherwise(False)


def _compute_purities(
    leaves: DataFrame, crawl_purity: float, smoothing: float
) -> DataFrame:
    def smooth_towards(prior: Column) -> Column:
        smoothed_rate = F.try_divide(
            F.col("bad") + smoothing * prior, F.col("labelled") + smoothing
        )
        return F.coalesce(smoothed_rate, prior)

    hosts = leaves.groupBy("host").agg(*_sum_counts())
    hosts = hosts.select(
        "host", smooth_towards(F.lit(crawl_purity)).alias("host_purity")
    )
    return salted_join(leaves, hosts, ["host"], made_from=leaves).select(
        *_NODE_KEYS, smooth_towards(F.col("host_purity")).alias("purity")
    )
