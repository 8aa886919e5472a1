"""Loading sources named in a manifest.  All files are made up for the tests."""

import json
import os

import pytest

from territoria.__main__ import main
from territoria.plans.ingest import ingest_sources, read_manifest

CSV = 'code;nom;note\r\n01;"a;b";\r\n02;" c ";""\r\n03;"two\nlines";"say ""hi"""\r\n03;"two\nlines";"say ""hi"""\r\n'


def delivery(folder, **changes):
    entries = [{"name": "towns", "path": "towns.csv", "file_format": "csv", "delimiter": ";", "production_only": True},
               {"name": "units", "path": "units", "file_format": "json"}]
    os.makedirs(folder / "units")
    (folder / "towns.csv").write_text(CSV, newline="")
    (folder / "units" / "a.json").write_text('[{"code": "01", "size": 1.50, "codes": ["001", "002"]}]')
    (folder / "units" / "b.json").write_text('[\n{"code": "02", "size": 7, "codes": []}, {"code": "02"}]')
    entries[0].update(changes)
    (folder / "manifest.json").write_text(json.dumps(entries))
    return str(folder / "manifest.json")


def statuses(report):
    return [tuple(r) for r in report.collect()]


def test_all_formats_load_unchanged_and_once(spark, tmp_path):
    sources, raw = read_manifest(spark, delivery(tmp_path)), str(tmp_path / "raw")
    loaded = [("towns", "csv", "loaded", 4), ("units", "json", "loaded", 3)]
    assert statuses(ingest_sources(spark, sources, raw)) == loaded
    towns = [tuple(r) for r in spark.read.parquet(f"{raw}/towns").orderBy("code").collect()]
    assert towns == [("01", "a;b", None), ("02", " c ", ""), *[("03", "two\nlines", 'say "hi"')] * 2]
    units = {(r["code"], r["size"]): r["codes"] for r in spark.read.parquet(f"{raw}/units").collect()}
    assert units == {("01", "1.50"): ["001", "002"], ("02", "7"): [], ("02", None): None}
    os.remove(f"{raw}/towns/_SUCCESS")  # what a stopped load leaves
    assert [r[2] for r in statuses(ingest_sources(spark, sources, raw))] == ["loaded", "skipped"]
    development = statuses(ingest_sources(spark, sources, raw, production=False))
    assert development == [("towns", "csv", "skipped", None), ("units", "json", "loaded", 3)]


@pytest.mark.parametrize("changes", [{"file_format": "xml"}, {"name": "units"}, {"path": None}])
def test_wrong_entries_stop_the_load(spark, tmp_path, changes):
    with pytest.raises(ValueError):
        read_manifest(spark, delivery(tmp_path, **changes))


def test_command_line_loads_a_manifest(spark, tmp_path, capsys):
    assert main(["ingest", "--manifest", delivery(tmp_path), "--raw", str(tmp_path / "raw")]) == 0
    assert "towns" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "raw" / "units")).count() == 3
