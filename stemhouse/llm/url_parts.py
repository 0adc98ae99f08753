"""Parts of a URL as native expressions. All are empty if it is null or has no `://`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    translate,
    when,
)

from stemhouse.llm.columns import or_empty

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z in lower case."""
    return translate(
        regexp_extract(or_empty(url), URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    return regexp_extract(or_empty(url), URL_PARTS_PATTERN, 2)


def url_query(url: Column | str) -> Column:
    return regexp_extract(or_empty(url), URL_PARTS_PATTERN, 3)


def url_key(url: Column | str) -> Column:
    """The key under which web archives file a URL, so that a site's pages sort together.

    `https://www.Example.org:443/A/?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`.
    """
    site = regexp_replace(url_host(url), r"^(.*@)?(www\d*\.)?|:(80|443)$", "")
    host = array_join(reverse(split(site, r"\.")), ",")
    path = regexp_replace(url_path(url), "^/|/$", "")
    query = nullif(array_join(sort_array(split(url_query(url), "&")), "&"), lit(""))
    key = lower(concat_ws("?", concat(host, lit(")/"), path), query))
    return when(site != "", regexp_replace(key, r"[\x00-\x20]", "%20")).otherwise("")
