"""Change records from the JSON text messages of a change connector.

A message is one JSON object with ``op``, ``ts_ms``, ``source``, ``before`` and
``after``.  Integers keep all 64 bits, decimals all their digits whether they are
written as text or as numbers.  A field that is left out is NULL, names match by
case, and unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.tables import TableSpec

SOURCE = "struct<db:string,table:string,server_id:bigint,file:string,pos:bigint,row:int,snapshot:string,ts_ms:bigint>"
# What a message bus tells of a message besides its text, as Spark's bus readers name it.
DELIVERY = {"feed_partition": ("partition", "int"), "feed_offset": ("offset", "bigint"), "landed_at": ("timestamp", "timestamp")}


def _wire_type(declared: T.DataType) -> str:
    return declared.simpleString() if isinstance(declared, (T.LongType, T.IntegerType)) else "string"


def change_records(messages: DataFrame, spec: TableSpec, extra: Sequence[tuple[str, str]] = (), value: str = "value") -> DataFrame:
    """Messages as change records of ``spec``'s table, for batches and streams alike.

    ``unreadable`` holds the text of a message that is not one JSON object of that shape
    and is NULL for the others; a NULL message is an empty text.  Columns ``partition``,
    ``offset`` and ``timestamp`` of ``messages``, where it has them, say how each message
    was delivered.
    """
    fields = [(c.name, _wire_type(c.spark_type)) for c in spec.columns] + list(extra)
    image = "struct<" + ",".join(f"`{name}`:{kind}" for name, kind in fields) + ">"
    envelope = f"struct<op:string,ts_ms:bigint,source:{SOURCE},before:{image},after:{image}>"
    # A parser stops after the first value of a text.  Inside an object and inside a list,
    # anything that follows the message breaks at least one of the two.
    text = F.coalesce(F.col(value).cast("string"), F.lit(""))
    in_object = F.concat(F.lit('{"message":'), text, F.lit("}"))
    in_list = F.concat(F.lit("["), text, F.lit("]"))
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    delivery = [(F.col(name) if name in messages.columns else F.lit(None)).cast(kind).alias(out) for out, (name, kind) in DELIVERY.items()]
    parsed = messages.select(
        *delivery,
        text.alias("_text"),
        F.from_json(in_object, f"message {envelope}, broken string", options).alias("_parsed"),
        F.try_parse_json(in_list).alias("_exact"),
    )
    whole = F.col("_parsed.broken").isNull() & F.col("_parsed.message").isNotNull() & F.col("_exact").isNotNull()
    whole = whole & F.try_variant_get("_exact", "$[1]", "variant").isNull()

    def image_with_exact_decimals(name: str) -> Column:
        out = F.col("_parsed.message")[name]
        for c in spec.decimal_columns:
            out = out.withField(c.name, F.try_variant_get("_exact", f"$[0].{name}['{c.name}']", "string"))
        return F.when(whole, out).alias(name)

    return parsed.select(
        *DELIVERY,
        *[F.when(whole, F.col("_parsed.message")[name]).alias(name) for name in ("op", "ts_ms", "source")],
        image_with_exact_decimals("before"),
        image_with_exact_decimals("after"),
        F.when(~whole, F.col("_text")).alias("unreadable"),
    )
