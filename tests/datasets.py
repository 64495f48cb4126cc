"""Test data and builders. All data is synthetic, including the deliberately malformed values."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railweave.schema import SCHEMAS, TABLES

RUN_TIME = datetime(2025, 4, 1, 6, 30, tzinfo=UTC)
RUN_LABEL = "20250401 06-30-00"

CALLS_SCHEMA = (
    "feed string, trip_id string, stop_sequence int, station_id string, route_id string, service_id string, "
    "arrival_s int, departure_s int"
)

CARRIER_FEED = {
    "agency.txt": (
        "agency_id,agency_name,agency_url,agency_timezone\n1,Rail One,u,Europe/Warsaw\n2,Bus One,u,Europe/Warsaw\n"
    ),
    "routes.txt": (
        'route_id,agency_id,route_short_name,route_long_name,route_type\nr1,1,R1,"A, ""B""",2.0\nr2,2,B1,C,3\n'
    ),
    "trips.txt": "trip_id,route_id,service_id,shape_id,block_id\n t1 ,r1,wk,s1,x\nt2,r2,we,s2,x\n",
    "stop_times.txt": (
        "trip_id,arrival_time,departure_time,stop_id,stop_sequence\r\n"
        "t1,23:50:00,23:50:00,1,1\r\nt1,24:10:00,24:10:00,2,2\r\n\r\nt1,24:30:00,24:30:00,9,3\r\nt2,8:00:00,8:00:00,3,1"
    ),
    "stops.txt": (
        '\ufeff"stop_id", stop_name,stop_lat,stop_lon\n'
        "1, BIELSKO-BIAŁA ,52.0,19.0\n2,łódź kaliska,52.1,19.0\n3,Aleja Bus,52.002,19.0\n"
    ),
    "calendar.txt": (
        "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
        "wk,1,1,1,1,1,0,0,20250101,20251231\nwe,0,0,0,0,0,1,1,20250101,20251231\n"
    ),
    "shapes.txt": (
        "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence\ns1,52,19,1\ns1,52.1,19,2\ns2,52,1e-5,1\ns2,nan,19,2\n"
    ),
}

CITY_FEED = {
    "agency.txt": "agency_name,agency_url,agency_timezone\nCity Rail,u,Europe/Warsaw\n",
    "routes.txt": "route_id,route_short_name,route_long_name,route_type\nr1,S1,,2\nr2,R9,,2\n",
    "trips.txt": 'route_id,service_id,trip_id,trip_headsign,shape_id\nr1,d1,t1,"two\nlines",x\nr2,d1,t2,NA,x\n',
    "stop_times.txt": (
        "stop_sequence,stop_id,trip_id,departure_time,arrival_time\n1,1,t1,6:00:00,6:00:00\n2,2,t1,6:20:00\n1,3,t2\n"
    ),
    "stops.txt": (
        "stop_lon,stop_lat,stop_id,stop_name\n19.0,52.001,1,Bielsko Peron 2\n19.0,52.2,2,Zgierz\n19.0,52.3,3,Other\n"
    ),
    "calendar_dates.txt": "service_id,date,exception_type\nd1,20250312,1\n",
    "shapes.txt": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence\n",
}

_EDGE_CASE_VALUES = {
    pa.string(): [
        None,
        "",
        " \t",
        "NA",
        "007",
        "7",
        "\u3000x\u00a0",
        'a,"b"\r\nc',
        "Żółć",
        "24:60:00",
        "20250230",
    ],
    pa.int32(): [None, -1, 0, 2, 2**31 - 1, -(2**31)],
    pa.float64(): [None, float("nan"), 0.0, -0.0, 1e-9, 52.0, 19.0, 35.0, 40.0, 1e300],
}


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_inbox(
    spark: SparkSession, archives: dict[str, bytes | None], first_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Create manifest and delivery DataFrames with one row per feed."""
    entries = list(enumerate(archives.items(), first_id))
    timestamp = RUN_TIME - timedelta(days=1)
    manifest = [
        (row_id, feed, "U", f"https://feeds.example/{feed}", "remark")
        for row_id, (feed, _) in entries
    ]
    deliveries = [
        (row_id, f"https://feeds.example/{feed}", timestamp, timestamp, data)
        for row_id, (feed, data) in entries
    ]
    return make_df(spark, "feed_manifest", manifest), make_df(
        spark, "feed_archives", deliveries
    )


def make_random_calls(
    seed: int, n_stations: int = 25, n_lines: int = 12
) -> list[tuple]:
    """Generate ``CALLS_SCHEMA`` rows for repeated trips on random lines, some of which revisit a station."""
    rng = random.Random(seed)
    calls = []
    for line in range(n_lines):
        stations = [
            f"s{rng.randrange(n_stations):02d}" for _ in range(rng.randint(2, 7))
        ]
        travel_times = [rng.choice([0, 120, 300, 600]) for _ in stations]
        for trip in range(rng.randint(2, 9)):
            departure_s = rng.randrange(5 * 3600, 11 * 3600, 60)
            for stop_index, (station, travel_time) in enumerate(
                zip(stations, travel_times)
            ):
                departure_s += travel_time + 60
                key = (f"F{line % 3}", f"t{line}-{trip}", stop_index * 9000)
                calls.append(
                    (*key, station, f"r{line}", "d", departure_s - 60, departure_s)
                )
    return calls


def write_empty_tables(source: str, target: Path) -> str:
    for table in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{source}/{table}.parquet").slice(0, 0),
            target / f"{table}.parquet",
        )
    return str(target)


def write_dirty_tables(source: str, target: Path) -> str:
    """Copy a dataset, injecting edge-case values, duplicates, conflicts, sparse sequence numbers and hot keys."""
    rng = random.Random(7)
    for table in SCHEMAS:
        original = pq.read_table(f"{source}/{table}.parquet")
        rows = original.to_pylist()
        for row in rows:
            _add_skew(table, row, rng)
        if table == "stops":
            hotspot = rng.choices(rows[::9], k=900)
            rows += [
                row
                | {
                    "stop_lat": rng.gauss(52.0, 0.0003),
                    "stop_lon": rng.gauss(19.0, 0.0005),
                }
                for row in hotspot
            ]
        if table in TABLES:
            fields = list(original.schema)[1:]
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 10)]
            for row in rng.sample(rows, len(rows) // 10):
                field = rng.choice(fields)
                row[field.name] = rng.choice(_EDGE_CASE_VALUES[field.type])
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
            rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema),
            target / f"{table}.parquet",
            write_statistics=False,
        )
    return str(target)


def _add_skew(table: str, row: dict, rng: random.Random) -> None:
    for column in ("stop_sequence", "shape_pt_sequence"):
        if row.get(column) is not None and len(row["feed"]) != 5:
            row[column] = (row[column] - 8) * 5000
    if table == "stops" and rng.random() < 0.1:
        row.update(stop_lat=52.01, stop_lon=19.01)
    elif table == "stops" and rng.random() < 0.4:
        row.update(stop_lat=rng.gauss(52.0, 0.0002), stop_lon=rng.gauss(19.0, 0.0003))
    elif table == "stop_changes" and row["change_id"] % 3 == 0:
        row.update(feed="NRX", stop_id="1")
    elif table == "feed_files" and rng.random() < 0.2:
        row["header"] = rng.choice(
            [None, [], [None, " ", "\tagency_id", "Stop_Id", "stop_id", "stop_id "]]
        )
