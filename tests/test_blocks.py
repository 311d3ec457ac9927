"""Tests for mapping a Python function over the records of a partition."""

from pyspark.sql import functions as F

from tickloom.operators.blocks import map_records


def test_output_buffer_does_not_grow_with_partition_size(spark):
    def count_buffered(records):
        released_count = [0]

        class TrackedLabel(str):
            def __del__(self):
                released_count[0] += 1

        for created_count, _ in enumerate(records):
            yield {
                "label": TrackedLabel("model"),
                "waiting": created_count - released_count[0],
            }

    def measure_peak_buffered(num_rows):
        result_df = map_records(
            spark.range(0, num_rows, 1, 1), count_buffered, "label string, waiting int"
        )
        count, peak_buffered = result_df.agg(F.count("label"), F.max("waiting")).first()
        assert count == num_rows
        return peak_buffered

    assert measure_peak_buffered(20_000) == measure_peak_buffered(5_000) <= 1000
