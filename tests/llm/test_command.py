from driftline.llm.__main__ import main
from tests.llm.corpus import stored


def test_runs_query_by_name(spark, small_dir, output):
    main(["token_counts", "--data", small_dir, "--output", output])
    assert spark.read.parquet(output).count() == len(stored(small_dir, "documents"))
