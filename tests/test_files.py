"""Exchange files and table versions read back exactly what was written."""

import os

from pyspark.sql import functions as F

from quadra.plans import geocode, links, pages, updates
from quadra.sources import files
from quadra.sources.tables import EXTRACTIONS, Tables
from tests.helpers import assert_same_rows, data_dir


def _empty_to_null(df):
    return df.select([F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def test_geocoded_csv_round_trip(spark):
    base = data_dir("odd")
    back = geocode.export_geocoded_csv(spark, base)
    assert_same_rows(back.toPandas(), _empty_to_null(geocode.geocoded(spark, base)).toPandas())


def test_extraction_csv_round_trip_keeps_repeats(spark):
    base = data_dir("odd")
    back = pages.ingest_extraction_csv(spark, base)
    log = Tables(spark, base).extraction_log.select(*EXTRACTIONS.fieldNames())
    assert_same_rows(back.toPandas(), _empty_to_null(log).toPandas())


def test_csv_has_bom_header_and_quotes(spark, tmp_path):
    # Invented rows with separators, quotes and a line break inside fields.
    df = spark.createDataFrame([(1, 'a;b "q"\nline', None, 1.5)], "id long, url string, source string, lat double")
    path = str(tmp_path / "out")
    files.write_csv(df, path, sep=";", header=["id", "url", "fonte", "lat"])
    parts = [open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path))
             if f.endswith(".csv")]
    assert parts and all(p.startswith("\ufeffid;url;fonte;lat\n") for p in parts)
    assert any('"a;b ""q""\nline"' in p for p in parts)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("url", T.StringType()),
                           T.StructField("fonte", T.StringType()), T.StructField("lat", T.DoubleType())])
    back = files.read_csv(spark, path, schema, sep=";").first()
    assert (back.id, back.url, back.fonte, back.lat) == (1, 'a;b "q"\nline', None, 1.5)


def test_published_version_is_partitioned_and_equal(spark):
    base = data_dir("sf0.01")
    back = updates.publish_listings_by_town(spark, base)
    assert_same_rows(back.toPandas(), updates.applied(spark, base).drop("_updated").toPandas())
    assert back.inputFiles() and all("municipality_id=" in f for f in back.inputFiles())


def test_merge_file_written_with_link_columns(spark):
    out = links.merge_collection_files(spark, data_dir("sf0.01"))
    assert out.columns == ["collected_on", "extracted_at", "http_status", "id", "latitude", "listing_ref",
                           "longitude", "seq", "source", "status", "url"]
