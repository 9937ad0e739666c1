"""Extract the main text from a DataFrame of pages in a single pass, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pairsignal.llm.common.words import make_blockwise_udf
from pairsignal.llm.html.density import mark_content, compute_densities
from pairsignal.llm.html.dom import Node, parse
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NODE_FIELDS = {
    "parent": pa.int32(),
    "tag": pa.string(),
    **dict.fromkeys(("chars", "link_chars", "tags", "link_tags"), pa.int64()),
    **dict.fromkeys(("density", "density_sum"), pa.float64()),
    "is_content": pa.bool_(),
    "text": pa.string(),
}
_NODE_LIST_TYPE = pa.list_(pa.struct({"node": pa.int32(), **_NODE_FIELDS}))


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with each page's main text. All rows and other columns are preserved.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined in
    document order with a blank line. Two consecutive line breaks also end a block. The entire HTML is parsed,
    even if it is large, deeply nested or malformed. Null pages and pages with no main content produce an empty
    string. Ties between equally dense subtrees are resolved in favour of the first.
    """
    return pages.withColumn(
        text_col, make_blockwise_udf(_extract_main_texts, "string")(html_col)
    )


def node_densities(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Return one row per DOM node with its counts, densities and ``is_content``, for debugging extraction."""
    nodes = make_blockwise_udf(
        _extract_node_lists, from_arrow_type(_NODE_LIST_TYPE).simpleString()
    )(html_col)
    return pages.select(id_col, F.inline(nodes))


def _analyse(html: str) -> list[Node]:
    nodes = parse(html)
    compute_densities(nodes)
    mark_content(nodes)
    return nodes


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    articles = (
        (node.text for node in _analyse(html) if node.is_content and node.text)
        for html in pages.to_pylist()
    )
    return pa.array(["\n\n".join(blocks) for blocks in articles], pa.string())


def _extract_node_lists(pages: pa.Array) -> pa.Array:
    def to_row(node_idx: int, node: Node) -> tuple:
        return node_idx, *(getattr(node, name) for name in _NODE_FIELDS)

    return pa.array(
        [
            [to_row(*entry) for entry in enumerate(_analyse(html))]
            for html in pages.to_pylist()
        ],
        _NODE_LIST_TYPE,
    )
