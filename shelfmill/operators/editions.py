"""Entity resolution for catalog records that are editions of the same work."""

from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal
from shelfmill.functions.text import remove, strip
from shelfmill.operators.components import connected_components
from shelfmill.operators.joins import with_salt
from shelfmill.operators.relational import extend, project

_ISBN_13_PATTERN = literal(r"\A[0-9]{13}\z")


def cluster_editions(books: DataFrame) -> DataFrame:
    """Return each ``seq`` with ``cluster_seq`` (its cluster's minimum ``seq``) and ``cluster_size``.

    Records match on book key, on ISBN-13, or on author and title ignoring case and surrounding
    whitespace. Clusters are the connected components of the match graph.
    """
    components = connected_components(_build_spanning_edges(_build_match_keys(books)))
    return project(
        project(books, node="seq").join(components, "node", "left"),
        seq="node",
        cluster_seq="coalesce(root, node)",
        cluster_size="coalesce(size, 1)",
    )


def _build_match_keys(books: DataFrame) -> DataFrame:
    """Return up to three match keys per record, each with a type (``kind``) and value (``identity``)."""
    normalized = project(
        books,
        "seq",
        "book_key",
        digits=f"regexp_substr({remove('isbn', '-')}, {_ISBN_13_PATTERN})",
        writer=f"nullif(lower({strip('author')}), '')",
        title=f"nullif(lower({strip('book_name')}), '')",
    )
    # The length prefix prevents ("ab", "c") from colliding with ("a", "bc").
    author_title_key = "concat(length(writer), ':', writer, title)"
    match_keys = (
        f"posexplode(array(book_key, digits, {author_title_key})) AS (kind, identity)"
    )
    return normalized.selectExpr("seq", match_keys).where("identity IS NOT NULL")


def _build_spanning_edges(match_keys: DataFrame) -> DataFrame:
    """Connect the n records sharing a match key with n - 1 edges, salting to avoid a skewed task.

    Each record points to the minimum ``seq`` in its salt bucket, and each bucket minimum points to
    the overall minimum for the key.
    """
    with_bucket_min = extend(
        with_salt(match_keys, ["seq"]),
        slice_lowest="min(seq) OVER (PARTITION BY kind, identity, _salt)",
    )
    root_window = "PARTITION BY kind, identity, if(seq = slice_lowest, -1, _salt)"
    return project(
        with_bucket_min, node="seq", root=f"min(slice_lowest) OVER ({root_window})"
    )
