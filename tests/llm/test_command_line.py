import pytest

from tests.support import data_folder, query_rows
from txnrisk import cli
from txnrisk.llm import jobs


@pytest.mark.parametrize(
    ("arguments", "rows"),
    [
        (["chat_examples"], "conversations WHERE role = 'assistant'"),
        (["document_fingerprints", "--scale=8"], "documents"),
    ],
)
def test_job_writes_expected_row_count(spark, tmp_path, arguments, rows):
    data_dir = data_folder("sf0.001")
    output_path = str(tmp_path / "result")
    cli.main([*arguments, data_dir, f"--result={output_path}"], [jobs])
    assert [(spark.read.parquet(output_path).count(),)] == query_rows(
        data_dir, f"SELECT count(*) FROM {rows}"
    )
