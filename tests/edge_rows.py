"""The hand-made edge fixture: fourteen invoice lines covering ties, unknown customers,
repeats, returns, zero net quantity, a leading-zero code, accents and quotes, a rounding
midpoint, zero/negative/null prices and null country, price and quantity."""

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.schema import LINE_SCHEMA

EDGE_ROWS = [
    ("1001", "A1", "Red mug", 6, "2024-01-05 08:30:00", 2.5, "501", "France"),
    ("1001", "B2", "Blue plate", 4, "2024-01-05 08:30:00", 5.0, "501", "France"),
    ("1002", "A1", "Red mug", 3, "2024-01-05 09:00:00", 2.5, "502", "Spain"),
    ("1002", "A1", "Red mug", 3, "2024-01-05 09:00:00", 2.5, "502", "Spain"),
    ("1002", "B2", "Blue plate", 3, "2024-01-05 09:00:00", 5.0, "502", "Spain"),
    ("C1003", "A1", "Red mug", -2, "2024-01-06 10:00:00", 2.5, "501", "France"),
    ("1004", "B2", "Blue plate", 3, "2024-01-06 11:00:00", 5.0, None, "France"),
    ("1004", "007", "Lamp", 1, "2024-01-06 11:00:00", 40.0, None, "France"),
    ("1005", "D4", "Candle", 2, "2024-01-07 12:00:00", 0.3, "503", "Côte d'Ivoire"),
    ("1005", "D4", "Candle", -2, "2024-01-07 12:00:00", 0.3, "503", "Côte d'Ivoire"),
    ("1006", "E5", None, 5, "2024-01-08 13:00:00", 0.0, "504", None),
    ("1007", "F6", "Sample", 1, "2024-01-09 14:00:00", 0.00005, "505", "Spain"),
    ("1008", "G7", "Unpriced", 2, "2024-01-10 15:00:00", None, "506", "Spain"),
    ("1009", "H8", "Adjustment", None, "2024-01-11 16:00:00", -1.0, "507", "Spain"),
]


def edge_lines(spark: SparkSession, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS, LINE_SCHEMA).repartition(partitions)


def empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LINE_SCHEMA)
