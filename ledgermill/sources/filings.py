"""Parse XML filings into nested columns.

Spark's ``from_xml`` is not used because it cannot distinguish valid filings from malformed ones: it accepts any
root element and trailing text after the root, and keeps the last value of a repeated field. This module only
extracts the structure; number parsing, rules and the mapping are all Spark expressions in ``operators.accounts``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS = ("m1", "m2", "m3", "m4")

# Bytes of XML parsed per output batch. The resulting Python objects take many times as much memory.
_SLICE_BYTES = 1 << 18

_LINE = pa.struct([(name, pa.string()) for name in ("page", "code", *CELLS)])
_FILING = pa.struct(
    [
        ("fault", pa.string()),
        ("identity", pa.map_(pa.string(), pa.string())),
        ("pages", pa.list_(pa.string())),
        ("lines", pa.list_(_LINE)),
    ]
)


def _lay_out(text: str | None) -> dict:
    try:
        root = ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return {"fault": "bad_xml"}
    namespace = root.tag[: root.tag.find("}") + 1]
    filings = root.findall(namespace + "bilan")
    if root.tag != namespace + "bilans" or len(filings) != 1:
        return {"fault": "bad_structure"}
    fields = [
        field for block in filings[0].findall(namespace + "identite") for field in block
    ]
    pages = [
        page
        for block in filings[0].findall(namespace + "detail")
        for page in block.findall(namespace + "page")
    ]
    if not fields or not pages:
        return {"fault": "bad_structure"}
    identity: dict[str, str] = {}
    for field in fields:
        identity.setdefault(
            field.tag.rpartition("}")[2], "".join(field.itertext()).strip(" \t\r\n")
        )
    page_numbers = [page.get("numero") for page in pages]
    lines = [
        {**line.attrib, "page": page_number}
        for page, page_number in zip(pages, page_numbers)
        for line in page.findall(namespace + "liasse")
    ]
    return {"identity": identity, "pages": page_numbers, "lines": lines}


def _lay_out_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse XML documents in input order, yielding batches of bounded size regardless of the input batch size."""
    for batch in batches:
        parsed_filings, buffered_bytes = [], 0
        for text in batch:
            parsed_filings.append(_lay_out(text.as_py()))
            buffered_bytes += text.as_buffer().size if text.is_valid else 0
            if buffered_bytes >= _SLICE_BYTES:
                yield pa.array(parsed_filings, _FILING)
                parsed_filings, buffered_bytes = [], 0
        if parsed_filings:
            yield pa.array(parsed_filings, _FILING)


def parse_filings(
    documents: DataFrame, keep: Sequence[Column | str], text: Column | str = "xml_text"
) -> DataFrame:
    """Return the ``keep`` columns and the parsed fields of each document. Also supports streaming DataFrames.

    ``fault`` is ``bad_xml``, ``bad_structure`` or null. For a valid document, ``identity`` maps field names
    to their text, ``pages`` lists the page numbers, and ``lines`` contains every form line in document order
    with its raw page, code and cell values.
    """
    parsed_filing = F.arrow_udf(_lay_out_batches, from_arrow_type(_FILING))(text)
    # A generator expression is evaluated once, whereas a plain column would be inlined into each downstream filter.
    return documents.select(*keep, F.inline(F.array(parsed_filing)))
