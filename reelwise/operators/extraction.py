"""Extract records from stored title and plot pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, max_by, struct, when

from reelwise.functions import urls
from reelwise.functions.markup import Rule, Selector, extract_page_fields
from reelwise.functions.once import expand_struct_once
from reelwise.operators.catalog import is_complete
from reelwise.operators.joins import is_small, filter_by_keys
from reelwise.schemas import RECORD_FIELDS
from reelwise.sources.inputs import repartition_if_few_files
from reelwise.workspace import checkpointed

# Selectors that locate each field in the external site's HTML.
_HERO_SELECTORS = (Selector("div", "hero"),)
TITLE_RULES = (
    Rule("title", Selector("h1"), _HERO_SELECTORS),
    Rule("release_year", Selector("a", "link"), _HERO_SELECTORS),
    Rule("runtime", Selector("li"), _HERO_SELECTORS, pick="last"),
    Rule("score", Selector("span", "score"), _HERO_SELECTORS),
    Rule("genres", Selector("span", "chip"), (Selector("div", "chips"),), pick="all"),
    Rule("poster", Selector("img"), (Selector("div", "media"),), attribute="srcset"),
)
PLOT_RULES = (
    Rule(
        "summary", Selector("p"), (Selector("ul", element_id="plots"), Selector("li"))
    ),
)
TITLE_FIELDS = tuple(rule.name for rule in TITLE_RULES)

# Required pages and fields. Order matters: only the first missing one is reported.
_REQUIRED_FIELDS = (
    "title_page",
    "title",
    "release_year",
    "runtime",
    "genres",
    "poster",
    "score",
    "plot_page",
    "summary",
)


def extract_fields(
    pages: DataFrame, rules: Sequence[Rule], html_col: str = "html"
) -> DataFrame:
    """Replace ``html_col`` with one column per rule, parsing each page only once."""
    return pages.select(
        "*", expand_struct_once(extract_page_fields(col(html_col), rules))
    ).drop(html_col)


def _with_fields(
    pages: DataFrame, rules: Sequence[Rule] = TITLE_RULES + PLOT_RULES
) -> DataFrame:
    return extract_fields(pages, rules).withColumn(
        "poster", urls.last_srcset_url(col("poster"))
    )


def _filter_pages_by_kind(pages: DataFrame, kind: str) -> DataFrame:
    url = col("url")
    filtered = pages.filter(urls.get_page_type(url) == kind)
    return filtered.select(
        "page_id", urls.id_from_url(url).alias("external_id"), "html"
    )


def extract_title_pages(pages: DataFrame) -> DataFrame:
    """Extract the six title fields from every title page fetch."""
    return _with_fields(_filter_pages_by_kind(pages, "title"), TITLE_RULES)


def extract_plot_pages(pages: DataFrame) -> DataFrame:
    """Extract the first summary from every plot page fetch."""
    return extract_fields(_filter_pages_by_kind(pages, "plot"), PLOT_RULES)


def _filter_site_fetches(pages: DataFrame, site: str) -> DataFrame:
    """Return the site's title and plot page fetches, with ``recency`` as a per-URL sort key."""
    url = col("url")
    fetches = pages.filter(url.startswith(site)).select(
        urls.id_on_site(url, site).alias("external_id"),
        urls.get_page_type(url).alias("kind"),
        struct("fetched_at", "page_id").alias("recency"),
        "page_id",
        "html",
    )
    return fetches.filter(col("external_id").isNotNull())


def _newest(value: Column | str, kind: str) -> Column:
    return max_by(value, when(col("kind") == kind, col("recency")))


def _latest_field_aggregates() -> list[Column]:
    fields = _newest(struct(*TITLE_FIELDS), "title").alias("fields")
    return [fields, _newest("summary", "plot").alias("summary")]


def _extract_latest_fields(
    fetches: DataFrame, target_ids: DataFrame | None = None
) -> DataFrame:
    """Extract fields from the latest title and plot pages per id, covering at least ``target_ids``.

    Pages are parsed before grouping, so the aggregation shuffles fields rather than HTML. The
    latest page ids are first selected from metadata columns; if they are small enough to
    broadcast, all other pages are filtered out before parsing.
    """
    metadata = fetches.drop("html")
    if target_ids is not None:
        metadata = filter_by_keys(metadata, target_ids, ["external_id"])
    latest = metadata.groupBy("external_id", "kind").agg(
        F.max("recency").alias("newest")
    )
    latest = checkpointed(latest.select("newest.page_id"))
    if is_small(latest):
        fetches = fetches.join(broadcast(latest), "page_id", "left_semi")
    # Represent a missing page as null, the same as a missing field.
    flagged = repartition_if_few_files(fetches).withColumn(
        "page", when(col("html").isNotNull(), True)
    )
    page_flags = [
        _newest("page", kind).alias(f"{kind}_page") for kind in ("title", "plot")
    ]
    grouped = (
        _with_fields(flagged)
        .groupBy("external_id")
        .agg(*_latest_field_aggregates(), *page_flags)
    )
    return grouped.select("*", "fields.*")


def extract_records(pages: DataFrame, site: str = urls.DEFAULT_SITE) -> DataFrame:
    """Extract a record for every id whose latest title and plot pages contain all fields."""
    return (
        _extract_latest_fields(_filter_site_fetches(pages, site))
        .filter(is_complete())
        .select(*RECORD_FIELDS)
    )


def extract_records_with_status(
    target_ids: DataFrame, pages: DataFrame, site: str = urls.DEFAULT_SITE
) -> DataFrame:
    """Extract each target id's latest fields and report the first ``missing`` page or field."""
    target_ids = checkpointed(target_ids)
    extracted = _extract_latest_fields(_filter_site_fetches(pages, site), target_ids)
    missing = coalesce(*[when(col(name).isNull(), name) for name in _REQUIRED_FIELDS])
    attempts = target_ids.join(extracted, "external_id", "left")
    return attempts.select(*RECORD_FIELDS, missing.alias("missing"))


def filter_successful_extractions(attempts: DataFrame) -> DataFrame:
    """Return the complete records from the extraction attempts."""
    return attempts.filter(col("missing").isNull()).select(*RECORD_FIELDS)


def filter_failed_extractions(attempts: DataFrame) -> DataFrame:
    """Return the id and first ``missing`` page or field of each failed extraction."""
    return attempts.filter(col("missing").isNotNull()).select("external_id", "missing")


def extract_latest_complete_records(
    pages: DataFrame, site: str = urls.DEFAULT_SITE
) -> DataFrame:
    """Extract a record per numeric id from its latest complete pages, in batch or streaming mode.

    Unlike in ``extract_records``, a failed fetch does not override an earlier successful one.
    Pages are parsed before grouping, so streaming state stores extracted fields rather than HTML.
    """
    fetches = _filter_site_fetches(pages, site).filter(
        col("external_id").rlike(r"\A[0-9]+\z")
    )
    is_title = col("kind") == "title"
    has_all_fields = when(is_title, is_complete(TITLE_FIELDS)).otherwise(
        is_complete(["summary"])
    )
    return (
        _with_fields(fetches)
        .filter(has_all_fields)
        .groupBy("external_id")
        .agg(*_latest_field_aggregates())
        .filter(is_complete(["fields", "summary"]))
        .select("external_id", "fields.*", "summary")
        .select(*RECORD_FIELDS)
    )
