import pytest
from pyspark.errors import AnalysisException

from footfall.llm import queries
from footfall.llm.__main__ import JOBS, main
from tests.compare import assert_rows_equal


def test_job_writes_output_and_refuses_to_overwrite(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    output_dir = f"{tmp_path}/verdicts"
    main(["apply-rules", data_dir, output_dir])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["apply-rules", data_dir, output_dir])
    assert_rows_equal(
        spark.read.parquet(output_dir), queries.rule_verdicts(spark, data_dir)
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--help"])
    help_text = capsys.readouterr().out
    assert exc_info.value.code == 0 and all(
        name in help_text and query.__doc__ in help_text for name, query in JOBS.items()
    )
