"""CSV headers and table locations."""

from __future__ import annotations

import csv

from starloom.functions.messages import decode_messages
from starloom.operators.sketches import misra_gries_top


def _read(stream, folder, name):
    query = (stream.writeStream.format("memory").queryName(name)
             .option("checkpointLocation", str(folder / name)).trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.table(name).count()


def test_only_json_numbers_convert(spark):
    # Made-up messages with number-like texts in a whole-number and a decimal field.
    texts = ['"42"', "7", '"1d"', '"0x1p3"', '""', '"1.5e1"']
    rows = [(bytearray(f'{{"customer_id": 1, "product_price": {t}}}', "utf-8"), i) for i, t in enumerate(texts)]
    found = decode_messages(spark.createDataFrame(rows, "value binary, offset long"), ["offset"]).orderBy("offset").collect()
    assert [r.product_price for r in found] == [42.0, 7.0, None, None, None, 15.0]


def test_frequent_keys_are_counted_with_all_rows(spark):
    df = spark.range(1000).selectExpr("if(id % 4 = 0, 'often', concat('k', id)) AS k")
    top = misra_gries_top(df, "k", capacity=100, min_share=0.2).collect()
    assert [r.k for r in top] == ["often"] and 230 <= top[0].est <= 250
