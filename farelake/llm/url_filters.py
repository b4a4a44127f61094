"""URL allow/block rules that propagate to every alias of a blocked address. Uses only Spark SQL.

An *address* is a URL without its scheme and fragment, with ASCII letters in the host lowercased. Addresses are
aliases if they are connected by a chain of redirects and canonical links, followed in either direction.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from farelake.llm.columns import evaluate_once, null_as_empty, pack_rows, unpack
from farelake.llm.components import connected_components
from farelake.llm.shuffles import aggregate_for_skew_join
from farelake.operators.scaling import with_join_hint
from farelake.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# URL parts that redirects commonly strip: mirror subdomains, default ports, index pages and tracking parameters.
_MIRROR_HOST = r"^(?:www\d?|m|mobile|amp)\.(?=[^.]+\.)|:(?:80|443)$"
_INDEX_PAGE = r"/(?:index\.(?:html?|php))?$"
_TRACKING_PARAM = r"^(?:utm_\w+|gclid|fbclid|ref)=|^$"
_INERT_OR_TAG = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to a ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in ``html``, skipping comments and scripts."""
    tags = array_remove(regexp_extract_all("html", lit(_INERT_OR_TAG), 1), "")
    tag = col("tag")
    is_canonical = _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    redirect_url = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]+)""", 1
    )
    reference = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, redirect_url
    )
    return (
        pages.select("url", explode(tags).alias("tag"))
        .select(
            "url", replace(trim(reference), lit("&amp;"), lit("&")).alias("reference")
        )
        .filter(col("reference") != "")
        .select("url", _resolve_url(col("url"), col("reference")).alias("target"))
    )


def derive_normalized_links(pages: DataFrame) -> DataFrame:
    """Map each ``url`` to a normalized ``target`` without mirror prefix, default port, index page or tracking parameters."""
    query_params = F.filter(
        split(substr(_url_part("url", 3), lit(2)), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM),
    )
    normalized_url = concat(
        lit("https://"),
        regexp_replace(url_host("url"), _MIRROR_HOST, ""),
        coalesce(
            nullif(regexp_replace(url_path("url"), _INDEX_PAGE, ""), lit("")), lit("/")
        ),
        when(
            size(query_params) > 0, concat(lit("?"), array_join(query_params, "&"))
        ).otherwise(""),
    )
    return pages.select("url", normalized_url.alias("target"))


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, its directly matched ``rule``, ``verdict`` and ``alias_rule``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule matches its host and all subdomains by path prefix. The
    longest match wins, and allow rules win ties. ``links`` has ``url`` and ``target``, and may pass through
    addresses that are not in ``pages``.

    A direct match always takes precedence. Otherwise a URL inherits from its aliases: it is allowed if any alias is
    explicitly allowed, else blocked if any is blocked, and ``alias_rule`` records the deciding rule. All other URLs
    are allowed.

    A null or hostless URL has no rule and no aliases, and links to or from one are ignored. Rules without a host or
    a known action are also ignored; a null rule path is treated as empty. Duplicate rows get the same verdict.
    """
    edges = links.select(
        _url_match_key("url").alias("node"), _url_match_key("target").alias("other")
    )
    roots = connected_components(edges).select(col("node").alias("address"), "root")
    page_addresses = pages.select(_url_match_key("url").alias("address")).filter(
        col("address").isNotNull()
    )
    addresses = (
        page_addresses.unionByName(roots.select(col("root").alias("address")))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("address")
        .agg(coalesce(F.min("root"), "address").alias("root"))
    )
    with_rules = stage(_with_best_rule(addresses, rules))
    precedence = struct("best.allows", "best.length", "best.rule")
    component_rules = aggregate_for_skew_join(
        with_rules.filter(col("best").isNotNull()),
        ["root"],
        F.max(precedence).alias("family"),
    )
    resolved_rules = with_rules.join(component_rules, "root").select(
        "address", "best", "family"
    )
    is_allowed = coalesce("best.allows", "family.allows", lit(True))
    return unpack(
        pack_rows(pages, address=_url_match_key("url")).join(
            resolved_rules, "address", "left"
        ),
        host=url_host("row.url"),
        path=url_path("row.url"),
        rule=col("best.rule"),
        verdict=when(is_allowed, ALLOW).otherwise(BLOCK),
        alias_rule=when(col("best").isNull(), col("family.rule")),
    )


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_as_empty(url), _HOST_PATH_QUERY, group)


def _url_match_key(url: Column | str) -> Column:
    return concat(nullif(url_host(url), lit("")), url_path(url), _url_part(url, 3))


def _with_best_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each address's ``best`` rule, joining on host suffixes so cost does not grow with the number of rule hosts."""
    host = translate("host", ascii_uppercase, ascii_lowercase)
    path = null_as_empty("path")
    rule_name = concat(host, path)
    is_allow_rule = col("action") == ALLOW
    rule = struct(
        length(rule_name).alias("length"),
        is_allow_rule.alias("allows"),
        rule_name.alias("rule"),
        path.alias("path"),
    )
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    rules_by_host = with_join_hint(
        stage(valid_rules.select(host.alias("rule_host"), rule.alias("rule")))
    )

    def build_host_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )

    max_labels = (
        rules_by_host.agg(F.max(size(split("rule_host", r"\.")))).first()[0] or 1
    )
    url = concat(lit("://"), "address")
    labels = split(substring_index(_url_part(url, 1), ".", -max_labels), r"\.")
    candidates = addresses.select(
        "*",
        url_path(url).alias("path"),
        explode(evaluate_once(labels, build_host_suffixes)).alias("suffix"),
    )
    join_condition = (col("suffix") == col("rule_host")) & col("path").startswith(
        col("rule.path")
    )
    return (
        candidates.join(rules_by_host, join_condition, "left")
        .groupBy("address", "root")
        .agg(F.max("rule").alias("best"))
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a reference to an absolute URL against the URL of the page that contains it."""

    def apply_path_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    reference_path = regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = coalesce(
        nullif(regexp_extract(url_path(base_url), r"^.*/", 0), lit("")), lit("/")
    )
    absolute_path = when(reference_path.startswith("/"), reference_path).otherwise(
        concat(base_dir, reference_path)
    )
    path = when(reference_path == "", url_path(base_url)).otherwise(absolute_path)
    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_path_segment), "/"
    )
    query = when(reference.startswith("#"), _url_part(base_url, 3)).otherwise(
        substr(reference, length(reference_path) + 1)
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .otherwise(concat(lit("https://"), url_host(base_url), normalized_path, query))
    )
