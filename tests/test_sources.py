import glob
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.ordering import number_rows
from tarmac.sources.csv import merge_csv, read_csv, read_csv_rows, write_csv
from tarmac.sources.tables import RUNWAYS_SCHEMA

# A made-up countries file in the export's style: every string quoted, NULL as an
# empty unquoted field, a comma inside quotes, the code NA, non-Latin names.
COUNTRIES_CSV = (
    '"id","code","name","continent","wikipedia_link","keywords"\n'
    '1,"AD","Andorra","EU","https://en.example.org/wiki/Andorra",\n'
    '2,"BQ","Bonaire, Sint Eustatius and Saba","NA","https://en.example.org/wiki/BQ","Caribbean Netherlands"\n'
    '3,"CI","Côte d\'Ivoire","AF","https://en.example.org/wiki/CI",\n'
    '4,"NA","Namibia","AF","https://en.example.org/wiki/Namibia",\n'
    '5,"RU","Россия","EU","https://en.example.org/wiki/RU","Russian Federation"\n'
    '6,"EG","مصر","AF","https://en.example.org/wiki/EG",\n'
    '7,"QQ","Say ""hi""","OC","https://en.example.org/wiki/QQ",\n'
    '8,"ZZ","  Spaced","AN","https://en.example.org/wiki/ZZ",""\n'
)

# Made-up runway rows with the export's blemishes: leading blanks, a quoted field
# with a leading blank, trailing blanks, empty fields, leading zeros, repeats.
RUNWAYS_CSV = (
    "id,airport_ref,airport_ident,length_ft,width_ft,lighted,closed,surface,le_ident,"
    "le_latitude_deg,le_longitude_deg,le_heading_degT,he_ident,he_heading_degT\n"
    "1,10,EA-1,3000,60,1,0,ASP , 09,,,90.5,27,270.5\n"
    "1,10,EA-1,3000,60,1,0,ASP , 09,,,90.5,27,270.5\n"
    '2,11,,,,0,0,"","9",,,,,\n'
    '3,12," EA,3",100,,0,1,"asp, gravel",H1,1.5,2.5,,,\n'
)


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def data_files(folder, pattern="part-*"):
    return sorted(glob.glob(os.path.join(folder, pattern)))


def test_countries_inferred(spark, scratch):
    path = write_file(scratch, "countries.csv", COUNTRIES_CSV)
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int"] + ["string"] * 5
    got = {r.id: r for r in df.collect()}
    assert len(got) == 8
    assert got[1].keywords is None
    assert got[2].name == "Bonaire, Sint Eustatius and Saba" and got[2].continent == "NA"
    assert got[3].name == "Côte d'Ivoire"
    assert got[4].code == "NA"
    assert got[5].name == "Россия" and got[6].name == "مصر"
    assert got[7].name == 'Say "hi"'
    assert got[8].name == "  Spaced" and got[8].keywords is None


def test_runways_with_schema(spark, scratch):
    path = write_file(scratch, "runways.csv", RUNWAYS_CSV)
    df = read_csv(spark, path, RUNWAYS_SCHEMA)
    got = [tuple(r) for r in df.orderBy("id").collect()]
    assert got[0] == got[1]
    assert got[0][7:9] == ("ASP ", "09")
    assert got[2][2] is None and got[2][7] is None and got[2][8] == "9"
    assert got[3][2] == " EA,3" and got[3][7] == "asp, gravel"
    assert got[0][11] == 90.5 and got[3][9] == 1.5


def test_merge_reads_each_file_by_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "two exports")
    write_file(folder, "a.csv", 'id,ident\n1,"09"\n2," x, y"\n')
    write_file(folder, "b.csv", 'note.old,ident,id\n"a,\nb","",3\n"c","9",4\n')
    got = merge_csv(spark, folder, "id bigint, ident string", multiLine=True)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "09"), (2, " x, y"), (3, None), (4, "9")]
    write_file(folder, "c.csv", "id,name\n5,z\n")
    with pytest.raises(ValueError, match="c.csv.*lacks the columns ident"):
        merge_csv(spark, folder, "id bigint, ident string", multiLine=True)


def test_csv_sink_single_file_header_overwrite(spark, scratch):
    target = os.path.join(scratch, "report")
    df = spark.createDataFrame([("b", None), ("  a ", "x"), ("c", "")], "name string, surface string")
    write_csv(df.repartition(3), target)
    write_csv(df.orderBy("name"), target)
    files = data_files(target)
    assert len(files) == 1 and files[0].endswith(".csv")
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))
    with open(files[0], encoding="utf-8") as f:
        text = f.read().splitlines()
    assert text[0] == "name,surface"
    back = [tuple(r) for r in read_csv_rows(spark, target, "name string, surface string").orderBy("pos").collect()]
    assert back == [(1, "a", "x"), (2, "b", None), (3, "c", None)]


def test_csv_sink_empty_report_keeps_header(spark, scratch):
    target = os.path.join(scratch, "empty")
    write_csv(spark.createDataFrame([], "le_ident string, cnt bigint"), target)
    with open(data_files(target)[0], encoding="utf-8") as f:
        assert f.read().strip() == "le_ident,cnt"


def test_one_column_null_survives_with_null_marker(spark, scratch):
    target = os.path.join(scratch, "idents")
    df = spark.createDataFrame([("09",), (None,), ("H1",)], "le_ident string")
    write_csv(df, target, null_value='""')
    back = [tuple(r) for r in read_csv_rows(spark, target, "le_ident string").orderBy("pos").collect()]
    assert back == [(1, "09"), (2, None), (3, "H1")]


def test_number_rows_global_order(spark):
    df = spark.createDataFrame([(f"k{i % 50:02d}", i % 7) for i in range(1000)], "config string, cnt int")
    hist = df.groupBy("config").agg(F.sum("cnt").alias("cnt")).repartition(6)
    got = [tuple(r) for r in number_rows(hist, [F.desc("cnt"), F.asc("config")]).collect()]
    assert [pos for _, _, pos in got] == list(range(1, 51))
    pairs = [(config, cnt) for config, cnt, _ in got]
    assert pairs == sorted(pairs, key=lambda t: (-t[1], t[0]))


@pytest.mark.parametrize("schema", [None, "id bigint, name string, town string"])
def test_files_with_other_column_orders_are_refused(spark, scratch, schema):
    for i, text in enumerate(["id,name,town\n1,North,Ash\n", "id,town,name\n2,Birch,South\n"]):
        with open(f"{scratch}/{i}.csv", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, scratch, schema).collect()
    rows = merge_csv(spark, scratch, "id bigint, name string, town string").collect()
    assert sorted(map(tuple, rows)) == [(1, "North", "Ash"), (2, "South", "Birch")]
