"""Builders for small test archives. All vehicles, plates and addresses are synthetic."""

import gzip
import json
import random
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetfeed.sources.archive import LINE_SCHEMA, LIST_SCHEMAS

LinesByFile = Mapping[str, Sequence[str]]

LINES_PER_SCRAMBLED_FILE = 3000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def compact_json(values: Mapping) -> str:
    text = json.dumps(values, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\u(....)|\\.", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )


def taxi_line(
    vehicle: object = "0000001", time: object = "2016-06-01 08:00:00", **changes
) -> str:
    values = {
        "id": vehicle,
        "time": time,
        "lon": "134.5",
        "speed": "30.0",
        "dir": "90",
        "status": "1",
        "alt": "12",
        "vehicleType": "1",
        "carry": "0",
        "vehicleNo": f"岚T{vehicle}",
        "lat": "23.4",
    }
    return compact_json(values | changes)


def bus_line(
    plate: object = "岚B1", time: object = "2016-01-04 08:00:00", **changes
) -> str:
    values = {
        "lastPosition": "3",
        "time": time,
        "lon": "134.5",
        "vehicleId": f"id-{plate}",
        "speed": "20.50",
        "currentStop": "市场",
        "vehicleCode": f"code-{plate}",
        "is_link_up": "1",
        "routeName": "2路",
        "vehicleNo": plate,
        "lat": "23.4",
    }
    return compact_json(values | changes)


def framed_line(*devices: str, time: str = "2016-12-07 08:00:00.000") -> str:
    segments = "".join(
        f"*111,{device},20161207075959,134.5,23.4,0,90,AB#" for device in devices
    )
    return f"{time} - /10.0.0.1:4000:{segments}*end"


def write_table(path: Path, schema: str, rows: Sequence[Sequence]) -> None:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), path, row_group_size=300
    )


def make_line_rows(files: LinesByFile) -> list[tuple[int, str, str]]:
    """Build the rows of a line table, with non-consecutive line ids."""
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return [(1000 * i - 5000, name, line) for i, (name, line) in enumerate(lines)]


def write_archive(
    directory: Path, **contents: LinesByFile | Sequence[Sequence]
) -> Path:
    """Write the given feed files and list rows as a Parquet archive; other tables are empty."""
    for feed in ("taxi", "bus", "framed"):
        write_table(
            directory / f"{feed}_lines.parquet",
            LINE_SCHEMA,
            make_line_rows(contents.pop(feed, {})),
        )
    for name, schema in LIST_SCHEMAS.items():
        write_table(directory / f"{name}.parquet", schema, contents.pop(name, []))
    assert not contents
    return directory


def write_large_fleet(directory: Path) -> Path:
    """Write three days of 60,000 devices, half of them new each day, plus a few hot keys."""
    rng = random.Random(9)
    files = {}
    for day in range(3):
        devices = [str(i) for i in range(30000 * day, 30000 * (day + 2))]
        devices += ["heavy"] * 3000 + ["barely"] * 660 + ["light"] * 300
        rng.shuffle(devices)
        files[f"FcdBusProxyMessage.2016-12-1{day}.log"] = [
            framed_line(*devices[start : start + 50])
            for start in range(0, len(devices), 50)
        ]
    return write_archive(directory, framed=files)


def write_scrambled_archive(directory: Path) -> Path:
    """Write four templates per feed in random row order. Latitude encodes the line's index."""
    name_patterns = {
        "taxi": "FCDGPS_0{}-06-16.txt",
        "bus": "BUSGPS_0{}-01-16.txt",
        "framed": "FcdBusProxyMessage.2016-12-0{}.log",
    }
    feed_days = [(feed, day) for feed in name_patterns for day in range(1, 5)]
    write_archive(
        directory,
        template_files=[
            (name_patterns[feed].format(day), feed) for feed, day in feed_days
        ],
        run_dates=[
            (i, feed, f"2017-01-0{day}", None)
            for i, (feed, day) in enumerate(feed_days)
        ],
        id_maps=[(1, "taxi", "9000000000", "x"), (2, "framed", "9000000000", "x")],
        bus_maps=[(1, "9000000000", "", "", "x", "y", "z")],
    )
    rng = random.Random(10)
    for feed, make_line in zip(
        name_patterns, (taxi_line, bus_line, framed_line), strict=True
    ):
        vehicles = (
            max(rng.randrange(-25, 50), 0) for _ in range(LINES_PER_SCRAMBLED_FILE)
        )
        base_lines = (make_line(str(9_000_000_000 + vehicle)) for vehicle in vehicles)
        lines = [line.replace("23.4", f"place{i}") for i, line in enumerate(base_lines)]
        rows = make_line_rows(
            {name_patterns[feed].format(day): lines for day in range(1, 5)}
        )
        write_table(
            directory / f"{feed}_lines.parquet",
            LINE_SCHEMA,
            rng.sample(rows, len(rows)),
        )
    return directory


def write_text_files(directory: Path, files: LinesByFile) -> Path:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return directory


def read_table(archive: Path, name: str) -> list[dict]:
    return pq.read_table(archive / f"{name}.parquet").to_pylist()


def list_part_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def read_output_lines(directory: Path, gzipped: bool = False) -> list[str]:
    """Read lines from the part files under a directory. They must be all plain or all `gzipped`."""
    decompress = gzip.decompress if gzipped else bytes
    texts = (
        decompress(path.read_bytes()).decode() for path in list_part_files(directory)
    )
    return [line for text in texts for line in text.split("\n")[:-1]]


def snapshot_files(directory: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and mtime of every file under a directory, to detect modifications."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}
