"""Field extraction from XML rate documents using a small Arrow UDF.

Spark's ``xpath`` fails the job on malformed XML, and ``from_xml`` neither validates a whole document
nor finds elements at arbitrary depth. The UDF uses only the standard library, so executors do not need
this package installed. It returns raw strings; numbers and dates are parsed in the JVM.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type


def document_outline(payload: Column, with_records: bool = False) -> Column:
    """Parse XML into a struct of ``has_record``, ``first_value`` (the first Value's text) and ``records``.

    If ``with_records`` is set, ``records`` holds the ``date``, ``value`` and ``nominal`` strings of every Record below
    the root, in document order. Missing fields are null. Malformed XML yields a null ``has_record`` and no records.
    """
    record_type = pa.struct(dict.fromkeys(("date", "value", "nominal"), pa.string()))
    outline_type = pa.struct(
        {
            "has_record": pa.bool_(),
            "first_value": pa.string(),
            "records": pa.list_(record_type),
        }
    )

    def parse_document(text: str | None) -> tuple:
        try:
            root = ElementTree.fromstring(text or "")
        except ElementTree.ParseError:
            return None, None, []
        record_elements = root.iterfind(".//Record") if with_records else ()
        records = [
            (record.get("Date"), record.findtext("Value"), record.findtext("Nominal"))
            for record in record_elements
        ]
        return root.find(".//Record") is not None, root.findtext(".//Value"), records

    @arrow_udf(from_arrow_type(outline_type))
    def outline_documents(texts: pa.Array) -> pa.Array:
        return pa.array(map(parse_document, texts.to_pylist()), outline_type)

    return outline_documents(payload)
