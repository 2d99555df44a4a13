from quadra.config import CHECK_NA, CHECK_NO, CHECK_YES, PRECISION_CENTROID, PRECISION_NONE, PRECISION_OWN
from quadra.operators.geocode import geocode_summary, geocode_summary_by_town

ROWS = [
    (1, "CENTRO", -25.7, PRECISION_OWN, CHECK_YES),
    (1, "CENTRO", -25.9, PRECISION_OWN, CHECK_NO),
    (1, "NORTE", None, PRECISION_NONE, CHECK_NA),
    (1, None, -25.7, PRECISION_OWN, CHECK_NA),
    (2, "CENTRO", -26.1, PRECISION_OWN, CHECK_NA),
    (2, "CENTRO", -26.1, PRECISION_CENTROID, CHECK_NA),
    (3, None, None, PRECISION_NONE, CHECK_NA),
]
SCHEMA = "municipality_id int, neighborhood string, latitude double, precision_level string, neighborhood_check string"


def test_summary_counts_by_hand(spark):
    geocoded = spark.createDataFrame(ROWS, SCHEMA)
    # rows, keys, keys with a point, located rows and their share, rows per precision level, mismatches
    assert tuple(geocode_summary(geocoded).first()) == (7, 3, 2, 5, 71.4, 4, 1, 2, 1)
    assert {tuple(r) for r in geocode_summary_by_town(geocoded).collect()} == {
        (1, 4, 2, 1, 3, 75.0, 3, 0, 1, 1), (2, 2, 1, 1, 2, 100.0, 1, 1, 0, 0), (3, 1, 0, 0, 0, 0.0, 0, 0, 1, 0)}
    assert tuple(geocode_summary(geocoded.limit(0)).first()) == (0, 0, 0, 0, 0.0, 0, 0, 0, 0)
