"""Builder for an archive of edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support.archives import bus_line, framed_line, taxi_line, write_archive

# Near-duplicate ids, and ids that sort differently in UTF-16 and code point order.
EDGE_CASE_IDS = ["", " 7", "7 ", "7", "07", "７", "a,b", 'q"\\', "🚕", "￮", "A", "a"]

# Ids that overlap or are prefixes or suffixes of one another, and short or non-ASCII ids.
DEVICE_IDS = [
    "9000000001",
    "90000000011",
    "90000000012",
    "00000000119",
    "1111111111",
    "11111111111111",
    "设备设备设备设备设备一",
    "id-with.marks#",
    "20161207075959",
    "short",
    "7",
]

POSITIONS = [
    ("134.57", "23.29"),
    ("-0.001", "-0.01"),
    ("-0.0", "5"),
    ("0.0", "-0"),
    ("180", "-90.000"),
    ("180.00000000000000001", "1"),
    ("0134.5699999999999999999", "023.4"),
    ("23.4", "134.5"),
    ("1e2", "5"),
    ("1 2", ""),
    (".5", "5."),
]


def make_malformed_json(line: str) -> list[str]:
    """Return malformed and edge-case variants of a valid line that a parser might mishandle."""
    values = json.loads(line)
    unclosed = line[:-1]
    return [
        *(
            "",
            "   ",
            "\t",
            "null",
            "[]",
            "{}",
            "noise }",
            line[:40],
            unclosed,
            f"[{line}]",
        ),
        *(
            line + suffix
            for suffix in (" x", "}", "]", "]}", line, f",{line}", '],"x":[{}', " \t")
        ),
        *(
            line + suffix
            for suffix in (',null],"x":[{}', ',{"time":"0"}]}', '],"items":[{}')
        ),
        '{}],"items":[' + line,
        line.replace('"', "'"),
        line.replace('"lon"', '"Lon"'),
        line.replace('"lon"', '"\\u006con"'),
        line.replace('"lon":"', '"lon":"\t'),
        line.replace('"lon":"', '"lon":"\\q'),
        json.dumps(values, indent=0).replace("\n", " "),
        json.dumps(dict(reversed(values.items()))),
        '{"lat":null,' + line[1:],
        *(
            f"{unclosed},{member}}}"
            for member in (
                "",
                '"lat":null',
                '"lat":null,"lon":null',
                '"speed":5.10',
                '"speed":-0',
                '"speed":1E3',
                '"speed":007',
                '"speed":NaN',
                '"speed":true',
                '"speed":["a"]',
                '"speed":"\\u001f\\b/\\u00e9"',
                '"extra":{"lat":null,"n":1}',
                '"note":1,"note":null',
                '"":"1"',
                '"time":20160601',
            )
        ),
        *(
            f'{unclosed},"time":"{time}"}}'
            for time in (
                "2016-06-01 08:00:00 GPS fix",
                "2016-06-01 08:00:00 ",
                "2016-06-01 08:00:00\\n",
                "2016-06-01  08:00:00",
                "2016-06-01T08:00:00",
                "2016-6-1 08:00:00",
                "2016-06-01",
            )
        ),
        *(
            line.replace(values["time"], time)
            for time in (
                "2016-02-30 08:00:00",
                "2016-06-01 24:00:00",
                "2016-06-01 23:59:60",
                "0000-01-01 00:00:00",
                "２０１６-06-01 08:00:00",
                "1969-12-31 23:59:59",
                "2016-03-13 02:30:00",
            )
        ),
    ]


def make_malformed_frames(header: str) -> list[str]:
    """Return framed lines with malformed or edge-case headers, segments and trailers."""
    id_a, id_b = DEVICE_IDS[:2]
    bodies = [
        *(
            "",
            "*",
            "***",
            "*end",
            "*1,a*2,b*",
            "*111*111,a*end",
            "*111,*end",
            "*111,,0#*end",
        ),
        *(
            "**1,a*end",
            "*1,a**end",
            "*,a*end",
            "*111,a,x,y,,*end",
            "*111,a,,,z*1,cut#**",
        ),
        f"*120,{id_a},20160229235959,door@rear #2,é{id_b} {id_b}é {id_b}*{id_a}",
        f"*120,{id_a},20160230000000,{'1' * 23},x{id_b}9 ²{id_b}*end",
        f"*105,{id_b},20161207075959*105,{id_b},2016120707595,0#*105,a,20161207075959",
    ]
    return [
        *(
            "",
            "  ",
            "111",
            header[:16],
            header.replace(".", ",", 1),
            "2016-02-30" + header[10:],
        ),
        *(header + body for body in bodies),
        *(
            f"{header[:23]}{suffix}*1,{id_a}*end"
            for suffix in ("", id_b, " /no-port", " a:b /:")
        ),
    ]


def _generate_times(rng: random.Random, day: datetime, n: int) -> list[datetime]:
    """Generate timestamps with ties, hour and day rollovers, and gaps under and over 10 minutes."""
    time = day + timedelta(seconds=rng.choice([-900, 3500, 30000, 85000]))
    times = []
    for _ in range(n):
        times.append(time)
        time += timedelta(seconds=rng.choice([0, 1, 20, 20, 300, 600, 601]))
    return times


def _generate_taxi_files(rng: random.Random) -> dict[str, list[str]]:
    files = {}
    for day in (datetime(2016, 6, 1), datetime(2016, 6, 2), datetime(2016, 6, 6)):
        lines = []
        for vehicle in rng.sample(
            [*EDGE_CASE_IDS, *(f"{i:07}" for i in range(20))], 26
        ):
            lon = 134.5
            for time in _generate_times(rng, day, rng.randint(1, 30)):
                lon += rng.choice([0, 0.001, 0.004, 0.3])
                position = (
                    rng.choice(POSITIONS)
                    if rng.random() < 0.1
                    else (f"{lon:.3f}", "23.4")
                )
                values = {
                    "lon": position[0],
                    "lat": position[1],
                    "speed": rng.choice(["0", "12.5", "40", "-3", "", "N/A", "12,5"]),
                    "carry": rng.choice(["1", "1", "1", "1", "0", "1 "]),
                }
                lines.append(taxi_line(vehicle, str(time), **values))
        lines += rng.choices(lines, k=20)
        rng.shuffle(lines)
        files[f"FCDGPS_{day:%d-%m-%y}.txt"] = lines

    first_day_lines = files["FCDGPS_01-06-16.txt"]
    copies = (
        json.loads(line.replace("2016-06-01", "2016-06-09"))
        for line in first_day_lines[15:]
    )
    files["FCDGPS_09-06-16.txt"] = [
        json.dumps(values | dict.fromkeys(("id", "vehicleNo"), f"c{values['id']}"))
        for values in copies
    ]
    files["FCDGPS_02-06-16.txt"] += (
        first_day_lines[:10] + [taxi_line("0000000", carry="1")] * 1200
    )
    files["FCDGPS_01-06-16.txt"] += make_malformed_json(taxi_line())
    files["FCDGPS_11-06-16.txt"] = ["only noise"]
    for name in (
        "FCDGPS_31-06-16.txt",
        "fcdgps_03-06-16.txt",
        "a b=c%2F+[1]{x}:é",
        "",
        "007",
    ):
        files[name] = first_day_lines[:5]
    return files


def _generate_bus_files(rng: random.Random) -> dict[str, list[str]]:
    files = {}
    for day in (datetime(2016, 1, 2), datetime(2016, 1, 4), datetime(2016, 1, 11)):
        lines = []
        for plate in rng.sample([*EDGE_CASE_IDS, *(f"岚B{i}" for i in range(20))], 24):
            codes = ["", str(rng.randint(0, 90))]
            for time in _generate_times(rng, day, rng.randint(1, 16)):
                values = {
                    "vehicleCode": rng.choices(codes, [1, 5])[0],
                    "currentStop": rng.choices(["市场", "", 'a "b", c'], [6, 1, 1])[0],
                    "lon": rng.choice(POSITIONS)[0],
                }
                lines.append(bus_line(plate, str(time), **values))
        rng.shuffle(lines)
        files[f"BUSGPS_{day:%d-%m-%y}.txt"] = lines
    files["BUSGPS_04-01-16.txt"] += make_malformed_json(bus_line())
    files["BUSGPS_04-01-16.txt"] += [
        bus_line(vehicleId=rng.choice("xxxy")) for _ in range(900)
    ]
    files["BUSGPS_03-01-16.txt"] = [""]
    files["BUSGPS_latest.tmp"] = files["BUSGPS_11-01-16.txt"][:12]
    return files


def _generate_framed_files(rng: random.Random) -> dict[str, list[str]]:
    files = {}
    devices = [*DEVICE_IDS, *(f"800000{i:04}0" for i in range(20))]
    for day in (datetime(2016, 12, 7), datetime(2016, 12, 8), datetime(2016, 12, 11)):
        lines = []
        for sender in range(12):
            sender_devices = rng.sample(devices, 4)
            for time in _generate_times(rng, day, rng.randint(1, 14)):
                segments = (
                    rng.choice(
                        [
                            f"111,{device},{time:%Y%m%d%H%M%S},134.5,23.4,0,90,AB#",
                            f"105,{device},{time:%Y%m%d%H%M%S},,",
                            f"120,{device},x,{rng.choice(devices)}{rng.choice(devices)},C0#",
                        ]
                    )
                    for device in rng.choices(sender_devices, k=rng.randint(0, 4))
                )
                header = f"{time}.{rng.choice(['000', '001'])} - /10.0.0.{sender % 5}:{sender}:"
                lines.append(
                    "*".join([header, *segments, rng.choice(["end", *sender_devices])])
                )
        lines += rng.choices(lines, k=10)
        rng.shuffle(lines)
        files[f"FcdBusProxyMessage.{day:%Y-%m-%d}.log"] = lines
    first_day_lines = files["FcdBusProxyMessage.2016-12-07.log"]
    first_day_lines += make_malformed_frames("2016-12-07 09:00:00.250 - /10.0.0.9:70:")
    first_day_lines += [framed_line(*rng.choices(devices, k=400))]
    files["FcdBusProxyMessage.2016-12-08.log"] += [framed_line("90000000000")] * 700
    files["FcdBusProxyMessage.2016-12-12.log"] = [
        "2016-12-12 00:00:00.000 - /10.0.0.9:70: closed"
    ]
    files["1.log"] = first_day_lines[:30]
    files["2.log"] = ["read failed"]
    return files


def _generate_id_maps(rng: random.Random) -> list[tuple]:
    rows = [
        ("taxi", rng.choice(EDGE_CASE_IDS), rng.choice([*EDGE_CASE_IDS, "new", None]))
        for _ in range(25)
    ]
    rows += [
        ("framed", rng.choice(DEVICE_IDS), rng.choice(DEVICE_IDS)) for _ in range(25)
    ]
    rows += [("taxi", f"chain{i}", f"chain{i + 1}") for i in range(45)]
    rows += [("framed", f"ring{i}", f"ring{(i + 7) % 40}") for i in range(40)]
    rows += [
        ("framed", "lead", "ring9"),
        ("framed", "a", "$1\\"),
        ("framed", "end", ""),
    ]
    rows += [
        ("framed", "", "x"),
        ("bus", "7", "8"),
        (None, "7", "9"),
        ("taxi", None, "7"),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def write_odd_archive(directory: Path) -> Path:
    rng = random.Random(1)
    bus_maps = [
        ("岚B1", "x", "code-岚B1", "岚B2", "2", ""),
        ("岚B1", "x", "code-岚B1", "岚B3", "3", "c"),
        ("岚B1", "other", "", "岚B4", "4", "d"),
        ("岚B1", "y", "code-岚B1", "岚B5", None, "e"),
        ("岚B3", "id-岚B3", "", "岚B1", "1", "a"),
        ("", "", "", 'a,"b"', "", ""),
    ]
    run_dates = [
        ("taxi", "2016-03-01", "2016-03-01"),
        ("taxi", "2016-03-01", "2016-02-20"),
        ("taxi", "2016-01-01", "yesterday"),
        ("taxi", "2016-01-02", None),
        ("taxi", "2016-01-02", "2015-05-05"),
        ("bus", "2016-02-29", "2016-07-07"),
        *(("framed", f"2016-04-{day}", None) for day in (10, 11, 11, 12, 13)),
        *(
            ("framed", text, None)
            for text in ("2015-02-29", " 2016-04-14", "2016-4-15", None)
        ),
        *((feed, "2016-04-16", None) for feed in ("Taxi", None)),
    ]
    run_ranges = [
        ("bus", "20160227", "20160301"),
        ("bus", "20160301235959", "20160301000000"),
        ("taxi", "20151231", "20160101060000"),
        ("framed", "20160402", "20160402"),
        ("framed", "20160402", "20160401"),
        ("bus", "20160230", "20160303"),
        ("bus", "20160401", "20160401250000"),
        ("bus", None, "20160401"),
        ("ferry", "20160401", "20160402"),
    ]
    output_paths = [
        "result/framed/2016-04-10/_SUCCESS",
        "result/framed/2016-04-10/part-00000",
        "result/framed/2016-04-11/retry/_SUCCESS",
        "result/framed/2016-04-12-old/_SUCCESS",
        "result/framed/2016-04-13",
        "old/result/taxi/2016-01-01/_SUCCESS",
        "result/bus/2011-01-01/_SUCCESS",
    ]
    return write_archive(
        directory,
        taxi=_generate_taxi_files(rng),
        bus=_generate_bus_files(rng),
        framed=_generate_framed_files(rng),
        id_maps=_generate_id_maps(rng),
        bus_maps=[(i, *row) for i, row in enumerate(bus_maps)],
        run_dates=[(i, *row) for i, row in enumerate(run_dates)],
        run_ranges=[(i, *row) for i, row in enumerate(run_ranges)],
        output_files=[
            (path, len(path), datetime(2016, 12, 23, tzinfo=UTC))
            for path in output_paths
        ],
        template_files=[
            *(
                (f"FCDGPS_{day}-06-16.txt", "taxi")
                for day in ("01", "06", "11", "20", "31")
            ),
            *((f"BUSGPS_{day}-01-16.txt", "bus") for day in ("02", "04", "11")),
            *(
                (f"FcdBusProxyMessage.2016-12-{day}.log", "framed")
                for day in ("07", "11")
            ),
            ("FCDGPS_02-06-16.txt", "bus"),
            ("FcdBusProxyMessage.2016-12-08.log", "ferry"),
        ],
    )
