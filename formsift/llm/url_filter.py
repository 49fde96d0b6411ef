"""Apply URL allow/block rules to pages and propagate blocks to their aliases, using only DataFrame operations.

Addresses connected by redirects or canonical links are aliases. Connected components of the alias graph are computed
on the cluster, and one blocked address blocks its whole component, except for pages that a rule explicitly allows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.literals import look_up
from formsift.llm.components import connected_components
from formsift.llm.joins import join_skewed, materialize
from formsift.llm.urls import (
    url_to_address,
    extract_alias_links,
    extract_host,
    extract_path,
    normalize_address,
    resolve_link,
)

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = "struct<length int, allows boolean, rule string, path string>"


class Rule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule, or null if none matches. Allow rules win ties."""
    rules_by_host = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {rule.verdict!r}"
            )
        rule_name = rule.host.lower() + rule.path
        entry = {
            "length": len(rule_name),
            "allows": rule.verdict == ALLOW,
            "rule": rule_name,
            "path": rule.path,
        }
        rules_by_host.setdefault(rule.host.lower(), []).append(entry)

    def get_suffix_rules(n_labels: Column) -> Column:
        return look_up(
            rules_by_host,
            f"array<{_RULE_SCHEMA}>",
            F.call_function("substring_index", host, F.lit("."), -n_labels),
        )

    max_labels = max(
        (rule_host.count(".") + 1 for rule_host in rules_by_host), default=1
    )
    host_rules = F.flatten(
        F.array_compact(
            F.transform(F.sequence(F.lit(1), F.lit(max_labels)), get_suffix_rules)
        )
    )
    return F.array_max(F.filter(host_rules, lambda rule: path.startswith(rule.path)))


def _join_rule_table(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by joining each host suffix to its rules' path lengths, then each resulting path prefix to its rule.

    This avoids comparing a page with every rule for its host, of which there may be millions.
    """
    host = F.lower("host")
    path = F.coalesce("path", F.lit("/"))
    verdict = F.col("verdict")
    verdict_error = F.raise_error(f"a rule's verdict is {ALLOW} or {BLOCK}")
    allows = F.when(verdict.isin(ALLOW, BLOCK), verdict == ALLOW).otherwise(
        verdict_error
    )
    valid_rules = rules.filter(~host.contains("/") & path.rlike(r"\A(/|\z)"))
    path_lengths = materialize(
        valid_rules.groupBy(host.alias("suffix")).agg(
            F.collect_set(F.length(path)).alias("lengths")
        )
    )
    rule_verdicts = materialize(
        valid_rules.groupBy(F.concat(host, path).alias("rule")).agg(
            F.bool_or(allows).alias("allows")
        )
    )

    df = df.withColumn("place", F.concat_ws("", "host", "path"))
    n_labels = F.explode(F.sequence(F.lit(1), F.size(F.split("host", r"\."))))
    suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("n_labels")
    )
    suffixes = (
        df.select("place", "host", "path").distinct().withColumn("n_labels", n_labels)
    )
    candidates = join_skewed(
        suffixes.withColumn("suffix", suffix), path_lengths, "suffix"
    ).select("*", F.explode("lengths"))
    rule_name = F.concat("suffix", F.left("path", "col")).alias("rule")
    matches = join_skewed(candidates.select("place", rule_name), rule_verdicts, "rule")
    longest_match = F.max(F.struct(F.length("rule"), "allows", "rule")).alias("own")
    best_matches = materialize(
        matches.groupBy("place")
        .agg(longest_match)
        .select("place", "own.allows", "own.rule")
    )
    matched_rule = F.when(F.col("rule").isNotNull(), F.struct("allows", "rule"))
    return (
        join_skewed(df, best_matches, "place", "left")
        .withColumn("own", matched_rule)
        .drop("place", "allows", "rule")
    )


def _with_matching_rule(df: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Add an ``own`` struct (``rule``, ``allows``) with the best match for each ``host`` and ``path``, or null."""
    if isinstance(rules, DataFrame):
        return _join_rule_table(df, rules)
    return df.withColumn(
        "own", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    redirects: DataFrame | None = None,
    assume_redirects: bool = True,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_by`` for each row.

    A list of ``rules`` is inlined in the query plan. A DataFrame of ``verdict``, ``host`` and ``path`` can be any size.

    A page that matches a rule gets that rule's verdict, so an explicit allow always overrides an inherited block.
    Any other page is blocked if one of its aliases is blocked, and allowed otherwise. Allows do not propagate, since
    any page could then bypass a block by linking to an allowed page. ``alias_group`` is the smallest address among
    the aliases, and ``blocked_by`` is the rule that caused the block (the smallest, if there are several).

    Aliases come from the canonical links and meta refresh redirects in ``html``, and from a crawler's ``redirects``
    (``url``, ``target``). Alias chains may pass through addresses that are not in ``pages``. With
    ``assume_redirects``, every address is also treated as redirecting to its ``normalize_address`` form.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed. Null HTML has no
    links. IDs are passed through unchanged, and rows with the same URL get the same verdict.
    Other columns are ignored regardless of name, and empty input produces no rows.
    """
    url_cols = (
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        url_to_address("url").alias("node"),
    )
    parsed_pages = materialize(
        pages.select("page_id", *url_cols, extract_alias_links("html").alias("links"))
    ).table
    links = parsed_pages.select("node", F.explode("links").alias("link"))
    if redirects is not None:
        links = links.unionByName(
            redirects.select(
                url_to_address("url").alias("node"), F.col("target").alias("link")
            )
        )
    edges = materialize(
        links.select("node", resolve_link(F.col("node"), F.col("link")).alias("target"))
    ).table
    if assume_redirects:
        nodes = edges.select(
            F.explode(F.array("node", "target")).alias("node")
        ).unionByName(parsed_pages.select("node"))
        edges = edges.unionByName(
            nodes.select("node", normalize_address("node").alias("target"))
        )
    components = connected_components(edges)

    component_id = F.coalesce("component", "node")
    parsed_pages = join_skewed(
        parsed_pages.drop("links"), components, "node", "left"
    ).withColumn("component", component_id)
    linked_nodes = components.table.select(
        F.explode(F.array("node", "component")).alias("node"), "component"
    )
    addresses = linked_nodes.unionByName(parsed_pages.select("node", "component"))
    host, path = (
        F.regexp_extract("node", r"^([^/]*)([^?]*)", group_index)
        for group_index in (1, 2)
    )
    address_rules = _with_matching_rule(
        addresses.withColumns({"host": host, "path": path}), rules
    )
    blocked = address_rules.select(
        "component", F.when(~F.col("own.allows"), F.col("own.rule")).alias("inherited")
    ).dropna()
    blocked = materialize(
        blocked.groupBy("component").agg(F.min("inherited").alias("inherited"))
    )
    parsed_pages = join_skewed(parsed_pages, blocked, "component", "left")

    matched_rule = F.col("own")
    blocked_by = F.when(matched_rule.isNull(), F.col("inherited")).when(
        ~matched_rule.allows, matched_rule.rule
    )
    return _with_matching_rule(parsed_pages, rules).select(
        "page_id",
        "host",
        "path",
        matched_rule.rule.alias("rule"),
        F.when(blocked_by.isNull(), ALLOW).otherwise(BLOCK).alias("verdict"),
        F.col("component").alias("alias_group"),
        blocked_by.alias("blocked_by"),
    )
