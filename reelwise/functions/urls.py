"""Build and parse URLs for a movie's title page, plot page and poster on the external site."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    split,
    substr,
    try_element_at,
    when,
)

# A title URL is <site><prefix><external id>/ and the plot URL appends the suffix to it.
DEFAULT_SITE = "https://films.example/title/"
ID_PREFIX = "tt"
PLOT_SUFFIX = "plotsummary"


def title_url(external_id: Column, site: str = DEFAULT_SITE) -> Column:
    """Build the title page URL, inserting the external id verbatim."""
    return concat(lit(site + ID_PREFIX), external_id, lit("/"))


def plot_url(external_id: Column, site: str = DEFAULT_SITE) -> Column:
    """Build the plot page URL for an external id."""
    return concat(title_url(external_id, site), lit(PLOT_SUFFIX))


def get_page_type(url: Column) -> Column:
    """Return ``title`` or ``plot`` based on the URL suffix, or null if neither matches."""
    return when(url.endswith("/"), "title").when(
        url.endswith(f"/{PLOT_SUFFIX}"), "plot"
    )


def id_from_url(url: Column) -> Column:
    """Extract the id (second-last segment minus the prefix) from any site's title or plot URL."""
    segment = try_element_at(split(url, "/"), lit(-2))
    return substr(segment, lit(len(ID_PREFIX) + 1))


def id_on_site(url: Column, site: str = DEFAULT_SITE) -> Column:
    """Return the id if ``url`` exactly matches a title or plot URL on ``site``, otherwise null."""
    pattern = rf"(?s)\A\Q{site}{ID_PREFIX}\E(.*)/(?:{PLOT_SUFFIX})?\z"
    return get(regexp_extract_all(url, lit(pattern)), 0)


def last_srcset_url(srcset: Column) -> Column:
    """Return the URL of the last (largest) image in a ``srcset`` of URL and width pairs."""
    return try_element_at(split(srcset, " "), lit(-2))
