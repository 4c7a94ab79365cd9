import json
from txnrisk import cli
from txnrisk.sources.warehouse import Warehouse


def parse_cli_args(*args):
    return cli.build_parser().parse_args(args)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert "load_transactions_and_users" not in cli.discover_jobs()
    assert all(name in help_text for name in cli.discover_jobs())


def test_ingests_csv_files_using_layouts_file(spark, tmp_path):
    fields = [
        {"name": "id", "kind": "int", "required": True},
        {"name": "name", "max_length": 5},
    ]
    (tmp_path / "layouts.json").write_text(
        json.dumps([{"name": "shops", "fields": fields, "key": "id"}])
    )
    (tmp_path / "shops.csv").write_text('ID,NAME\n1,"a,b"\n2,\n')
    options = {"--layouts": "layouts.json", "--out-dir": "out", "--result": "result"}
    cli.main(
        [
            "ingest",
            str(tmp_path),
            *(f"{option}={tmp_path / name}" for option, name in options.items()),
        ]
    )

    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        (0, "shops", 2, 0, "loaded", 2)
    ]
    loaded_df = Warehouse(spark, str(tmp_path / "out")).table("shops").read()
    assert sorted(loaded_df.collect()) == [(1, "a,b", 0), (2, None, 0)]
