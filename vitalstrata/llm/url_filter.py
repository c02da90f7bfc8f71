"""Filter pages with URL allow/block rules, propagating blocks to aliases so they cannot be bypassed.

URLs are aliases if they are linked by a redirect or canonical link, or normalize to the same value. Alias groups are
the connected components of that graph. A URL that matches a rule gets that rule's verdict, so an explicit allow always
holds. Any other URL is blocked if one of its aliases is. Allows do not propagate, because a page could otherwise
unblock itself by declaring an allowed page as its canonical URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from vitalstrata.llm.columns import ascii_lower, skew_safe_left_join
from vitalstrata.llm.components import connected_components
from vitalstrata.sources.scratch import materialized

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_MAX_URL_LENGTH = 256
_TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|gclid|fbclid)(=|\z)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z))"
_TARGET_URL_PATTERN = r"""\s*=\s*["']?\s*([^"'\s<>]+)"""
_CANONICAL_LINK_PATTERN = (
    r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref"""
    + _TARGET_URL_PATTERN
)
_META_REFRESH_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl"""
    + _TARGET_URL_PATTERN
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, alias_group, blocked_by`` for each ``(page_id, url, html)`` row.

    A rule ``(host, path, verdict)`` matches URLs on its host or any subdomain by path prefix. The longest match
    wins, and allow wins ties. Rules with a null field or an unknown verdict are ignored. Alias edges come from the
    pages' canonical links and meta refresh tags, and from the crawl's ``redirects`` as ``(url, target)``. Aliases
    need not appear in ``pages``. ``blocked_by`` is the blocked alias that an unmatched URL inherits its block from.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed. Null HTML has no
    links, and long HTML is not truncated. Duplicate rows and rows with null ids each get a verdict. Extra columns
    are ignored, and empty input returns an empty result.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    cleaned_pages = pages.select(
        "page_id",
        url.alias("url"),
        regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("html"),
    )
    page_links = materialized(
        cleaned_pages.select("page_id", "url", _extract_alias_urls().alias("targets"))
    )
    edges = page_links.select("url", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", _resolve_url(col("target"))))
    aliases = connected_components(
        edges.select(
            _normalize_url(url).alias("left"),
            _normalize_url(col("target")).alias("right"),
        )
    )

    urls = (
        page_links.select("url")
        .union(edges.select(explode(array("url", "target"))))
        .dropna()
        .distinct()
    )
    parsed = materialized(
        urls.withColumns(
            {
                "host": _extract_host(url),
                "path": _extract_url_part(url, 2),
                "node": _normalize_url(url),
            }
        )
    )
    with_components = skew_safe_left_join(
        materialized(_with_matching_rule(parsed, rules)), aliases, "node"
    )
    with_groups = materialized(
        with_components.withColumn("alias_group", coalesce("component", "node")).drop(
            "node", "component"
        )
    )
    blocked_groups = (
        with_groups.filter(col("verdict") == BLOCK)
        .groupBy("alias_group")
        .agg(F.min("url").alias("blocked_by"))
    )
    verdicts = materialized(
        skew_safe_left_join(with_groups, blocked_groups, "alias_group")
    )
    inherited_verdict = when(col("blocked_by").isNotNull(), BLOCK).otherwise(ALLOW)
    return skew_safe_left_join(
        page_links.select("page_id", "url"), verdicts, "url"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", inherited_verdict).alias("verdict"),
        "alias_group",
        when(col("rule").isNull(), col("blocked_by")).alias("blocked_by"),
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict``, using an equi-join on each host suffix."""
    valid_rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .filter(col("verdict").isin(ALLOW, BLOCK))
    )
    by_host = valid_rules.filter(col("host") != "").groupBy(
        ascii_lower(col("host")).alias("suffix")
    )
    rules_by_suffix = materialized(
        by_host.agg(
            collect_set(struct(col("path").alias("prefix"), "verdict")).alias("rules")
        )
    )
    max_depth = rules_by_suffix.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1

    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    suffixes = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    candidates = skew_safe_left_join(
        urls.select("url", "path", explode(suffixes).alias("suffix")),
        rules_by_suffix,
        "suffix",
    )
    matching_rules = F.filter("rules", lambda rule: startswith("path", rule["prefix"]))
    rule = concat("suffix", "prefix")
    precedence = struct(
        length(rule),
        col("verdict") == ALLOW,
        length("suffix"),
        rule.alias("rule"),
        "verdict",
    )
    best_matches = (
        candidates.select("url", "suffix", inline(matching_rules))
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
    )
    return urls.join(
        best_matches.select("url", "best.rule", "best.verdict"), "url", "left"
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(url, _URL_PARTS_PATTERN, group_index)


def _extract_host(url: Column) -> Column:
    return ascii_lower(_extract_url_part(url, 1))


def _normalize_url(url: Column) -> Column:
    """Return the normalized URL, or null if it has no host.

    Removes the scheme, default port, dot segments, redundant slashes, tracking parameters and fragment, and sorts
    the remaining query parameters. A long URL is replaced by its SHA-256 hash.
    """
    host = regexp_replace(_extract_host(url), r"\.?(:80|:443)?\z", "")

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent_path = regexp_replace(path, r"/[^/]*\z", "")
        child_path = concat_ws("/", path, segment)
        return (
            when(segment == "..", parent_path)
            .when(segment.isin("", "."), path)
            .otherwise(child_path)
        )

    path = aggregate(split(_extract_url_part(url, 2), "/"), lit(""), resolve_segment)
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    normalized = concat_ws(
        "?",
        concat(host, path),
        nullif(array_join(sort_array(query_params), "&"), lit("")),
    )
    return when(
        host != "",
        when(length(normalized) > _MAX_URL_LENGTH, sha2(normalized, 256)).otherwise(
            normalized
        ),
    )


def _extract_alias_urls() -> Column:
    """Extract the page's first canonical link and first meta refresh target as absolute URLs."""
    links = array_remove(
        array(
            *(
                regexp_extract("html", pattern, 1)
                for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
            )
        ),
        "",
    )
    return transform(
        array_compact(links),
        lambda link: _resolve_url(replace(link, lit("&amp;"), lit("&"))),
    )


def _resolve_url(link: Column) -> Column:
    """Resolve a possibly relative link to an absolute URL, using the ``url`` column as the base."""
    url = col("url")
    origin, path = regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), _extract_url_part(
        url, 2
    )
    base = (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), substring_index(origin, "//", 1))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), concat(origin, path))
        .when(link.startswith("#") | (link == ""), substring_index(url, "#", 1))
        .otherwise(concat(origin, regexp_replace(path, r"/[^/]*\z", ""), lit("/")))
    )
    return concat(base, link)
