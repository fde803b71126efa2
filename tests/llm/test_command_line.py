import pytest
from pyspark.errors import AnalysisException

from blotter.llm.__main__ import main
from tests.llm.corpora import make_documents, make_random_text


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    make_documents(spark, [make_random_text(0, 50), "too short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = [
        "quality_rules",
        "--data",
        str(tmp_path),
        "--target",
        f"{tmp_path}/verdicts",
    ]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    result_df = spark.read.parquet(f"{tmp_path}/verdicts").select("doc_id", "kept")
    assert sorted(result_df.collect()) == [(0, True), (1, False)]


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Each document's language" in capsys.readouterr().out
