"""URL allow and block rules. Blocks propagate to a page's aliases through redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.graph.identity import connected_components
from tunemill.llm import urls
from tunemill.llm.tables import read_corpus_table
from tunemill.operators.joins import join_dimension
from tunemill.sources.workspace import Workspace

# The production rules: verdict, host and path prefix.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES
) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by :func:`apply_url_rules`."""
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, inherited_rule`` for each ``page_id, url, html`` row.

    ``rules`` is a table of any size with a ``verdict`` (allow or block), a lowercase ``host`` and a ``path`` prefix. A
    rule matches URLs with that prefix on its host or any subdomain. The longest match wins, and allow wins ties.

    Canonical links, meta refresh tags and the crawler's ``redirects`` (``url``, ``location``) link URLs, crawled or
    not, into connected components of aliases. A page with no matching rule is blocked if any of its aliases is, with
    the blocking rule in ``inherited_rule``; otherwise it is allowed. An explicitly allowed page never inherits a block.

    A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed. Null html yields no
    aliases. Rules with a null field or unknown verdict are ignored. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    workspace = Workspace(pages.sparkSession, "url-filter")
    url, location = F.col("url"), F.col("location")
    url_columns = [
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        urls.normalise_url(url).alias("node"),
    ]
    aliases = urls.extract_alias_urls(url, F.col("html")).alias("aliases")
    parsed_pages = workspace.materialize(
        pages.select("page_id", url, *url_columns, aliases)
    )

    edges = parsed_pages.select(url, F.explode("aliases").alias("location"))
    if redirects is not None:
        edges = edges.union(redirects.select(url, urls.resolve_url(url, location)))
    nodes = edges.select(F.explode(F.array(url, location)).alias("url")).select(
        url_columns
    )
    rule_matches = workspace.materialize(
        _find_best_matching_rules(
            parsed_pages.select(nodes.columns).union(nodes), rules
        )
    )
    components = connected_components(
        edges.select(urls.normalise_url(url), urls.normalise_url(location)).toDF(
            "a", "b"
        ),
        workspace,
    )

    directly_blocked = rule_matches.filter("verdict = 'block'").join(
        components, "node", "left"
    )
    blocked_roots = directly_blocked.groupBy(
        F.coalesce("root", "node").alias("root")
    ).agg(F.min("rule").alias("inherited_rule"))
    blocked_roots = workspace.materialize(blocked_roots)
    inherited_blocks = (
        join_dimension(components, blocked_roots, ["root"], "inner")
        .select("node", "inherited_rule")
        .union(blocked_roots)
    )

    joined = join_dimension(parsed_pages, rule_matches, ["host", "path", "node"])
    joined = join_dimension(joined, workspace.materialize(inherited_blocks), ["node"])
    inherited_rule = F.when(F.col("rule").isNull(), F.col("inherited_rule"))
    verdict = F.coalesce(
        "verdict", F.when(inherited_rule.isNull(), "allow").otherwise("block")
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        inherited_rule.alias("inherited_rule"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the production rules to each page, including blocks inherited from its aliases."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark)
    )


def _find_best_matching_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct matching URL, by joining on its parent domains."""
    valid_rules = rules.selectExpr(
        "verdict", "host AS domain", "path AS prefix"
    ).dropna()
    valid_rules = valid_rules.filter("verdict IN ('allow', 'block') AND domain != ''")
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )

    url_domains = parsed_urls.withColumn("domain", F.explode(domains))
    matches = join_dimension(
        url_domains,
        valid_rules,
        ["domain"],
        "inner",
        condition=F.col("path").startswith(F.col("prefix")),
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy(parsed_urls.columns).agg(
        F.max(priority).alias("best")
    )
    return best_matches.select(*parsed_urls.columns, "best.rule", "best.verdict")
