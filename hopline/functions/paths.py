"""Column expressions for relative file paths and URLs, with ``/`` as the separator."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.functions.columns import ColumnOrName

# Captures a URL's scheme, authority, path, query and fragment (RFC 3986, appendix B). Each group includes its
# delimiter, so that an empty component can be distinguished from a missing one.
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def last_segment(path: ColumnOrName) -> Column:
    """Return the text after the last ``/``, which may be empty."""
    return F.substring_index(path, "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the text before the last ``/``, or an empty string for a file in the root."""
    return F.left(path, F.length(path) - F.length(last_segment(path)) - 1)


def folders_above(path: ColumnOrName) -> Column:
    """Return the paths of all ancestor folders of a file, outermost first."""
    segments = F.split(path, "/")
    folders = F.slice(segments, 1, F.size(segments) - 1)
    return F.transform(
        folders, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )


def confine(path: ColumnOrName) -> Column:
    """Drop empty, ``.`` and ``..`` segments to prevent path traversal outside the target folder."""
    return F.array_join(
        F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", ".", "..")), "/"
    )


def with_csv_ending(path: ColumnOrName) -> Column:
    """Replace a ``.txt`` extension with ``.csv``."""
    return F.regexp_replace(path, r"\.txt\z", ".csv")


def url_path(url: ColumnOrName) -> Column:
    """Extract the raw path of a URL (RFC 3986, appendix B). Unlike ``parse_url``, this accepts any string."""
    return F.regexp_extract(url, _URL_PATTERN, 3)


def resolve_url(base_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base_url`` (RFC 3986, section 5.2), without decoding or validation."""
    base_scheme, base_authority, base_path, base_query = (
        F.regexp_extract(base_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    scheme, authority, path, query, fragment = (
        F.regexp_extract(href, _URL_PATTERN, group) for group in range(1, 6)
    )
    has_scheme_or_authority = (scheme != "") | (authority != "")
    is_same_page = ~has_scheme_or_authority & (path == "")
    up_to_last_slash = F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    base_folder = F.when((base_authority != "") & (base_path == ""), "/").otherwise(
        up_to_last_slash
    )
    merged_path = F.when(
        has_scheme_or_authority | path.startswith("/"), path
    ).otherwise(F.concat(base_folder, path))
    return F.concat(
        F.when(scheme == "", base_scheme).otherwise(scheme),
        F.when(has_scheme_or_authority, authority).otherwise(base_authority),
        F.when(is_same_page, base_path).otherwise(remove_dot_segments(merged_path)),
        F.when(is_same_page & (query == ""), base_query).otherwise(query),
        fragment,
    )


def remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a URL path (RFC 3986, section 5.2.4)."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = F.concat(acc, segment)
        return (
            F.when(segment == "/..", folder_of(acc))
            .when(segment == "/.", acc)
            .otherwise(appended)
        )

    normalised = F.regexp_replace(
        F.regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", ""), r"/\.\.?\z", "$0/"
    )
    return F.aggregate(
        F.regexp_extract_all(normalised, F.lit("/[^/]*|[^/]+"), 0),
        F.lit(""),
        apply_segment,
    )
