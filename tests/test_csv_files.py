"""Delimited files on disk: separators, BOM and CRLF, header clean-up and folder loading."""

from __future__ import annotations

from statsmith.sources.csv_files import clean_name, load_directory, normalize_columns, read_delimited

PRICES = "\ufeffMánuður;Matur og  drykkur;Föt, skór\r\n2024M01;165,8;101\r\n2024M02;166,1;102\r\n"
VALUES = "Ár,Fjöldi fasteigna,Brunabótamat ,Fasteignamat\r\n2023,100,5000.5,4000\r\n2024,110,5100,\r\n"


def test_clean_name():
    assert [clean_name(n) for n in ["\ufeffLaun", " Alls ", "Fjöldi  fasteigna", "Föt, skór", "Ár"]] == [
        "wage_band", "all_occupations", "Fjöldi_fasteigna", "Föt,_skór", "year"]


def test_read_delimited_and_normalize(spark, tmp_path):
    f = tmp_path / "prices.csv"
    f.write_text(PRICES, encoding="utf-8")
    df = normalize_columns(read_delimited(spark, str(f), ";"))
    assert df.columns == ["month", "Matur_og_drykkur", "Föt,_skór"]
    rows = df.orderBy("month").collect()
    assert [r.month for r in rows] == ["2024M01", "2024M02"] and rows[0]["Matur_og_drykkur"] == "165,8"
    assert dict(df.dtypes)["Föt,_skór"] == "int"


def test_load_directory(spark, tmp_path):
    src = tmp_path / "landing"
    (src / "a").mkdir(parents=True)
    (src / "a" / "prices.csv").write_text(PRICES, encoding="utf-8")
    (src / "values.csv").write_text(VALUES, encoding="utf-8")
    (src / "readme.txt").write_text("skip me")
    dest = tmp_path / "silver"
    report = {r.table: r for r in load_directory(spark, str(src), str(dest)).collect()}
    assert {t: r.columns for t, r in report.items()} == {"prices": 3, "values": 4}
    values = spark.read.parquet(report["values"].path)
    assert values.columns == ["year", "Fjöldi_fasteigna", "Brunabótamat", "Fasteignamat"]
    assert dict(values.dtypes) == {"year": "int", "Fjöldi_fasteigna": "int", "Brunabótamat": "double", "Fasteignamat": "int"}
    assert sorted((r.year, r.Fasteignamat) for r in values.collect()) == [(2023, 4000), (2024, None)]
    load_directory(spark, str(src), str(dest))
    assert spark.read.parquet(report["prices"].path).count() == 2
