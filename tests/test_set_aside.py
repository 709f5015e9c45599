"""What jobs store besides their result.  The rows are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException

from runnel.plans import text


def test_counts_are_written_as_lines_to_a_new_folder(spark, tmp_path):
    spark.createDataFrame([(1, "a b a")], "line_id long, value string").write.parquet(f"{tmp_path}/text_lines.parquet")
    text.batch_word_count(spark, str(tmp_path), f"{tmp_path}/counts")
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/counts").collect()) == ["(a,2)", "(b,1)"]
    with pytest.raises(AnalysisException):
        text.batch_word_count(spark, str(tmp_path), f"{tmp_path}/counts")
