"""Edge-case tests for each job, using small archives with hand-computed expected results.

All vehicles, plates and addresses are synthetic. Line ids are -5000, -4000, ... in input order.
"""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from fleetfeed.plans.identities import buses, devices, lists, taxis
from fleetfeed.plans.loading import ingest
from fleetfeed.plans.movement import grid, tracks
from fleetfeed.plans.quality import copies, profiles, screening
from fleetfeed.plans.synthesis import days, load_tests, outages, resample
from tests.support.archives import bus_line, framed_line, taxi_line, write_archive
from tests.support.compare import assert_same_rows
from tests.support.runs import run_job

T1, T2, T3, T4 = (f"FCDGPS_0{day}-06-16.txt" for day in range(1, 5))
JUNE_1, JUNE_2, JUNE_3, JUNE_4 = (date(2016, 6, day) for day in range(1, 5))
BUS_FILE_JAN_4 = "BUSGPS_04-01-16.txt"
F1, F7, F8 = (f"FcdBusProxyMessage.2016-12-0{day}.log" for day in (1, 7, 8))
HEADER = "2016-12-07 08:00:00.000 - /10.0.0.1:4000:"
NEW_HEADER = "2016-12-02" + HEADER[10:]

# Length in km of 0.01 degrees of latitude.
STEP_KM = 6371 * math.pi / 18000


class Example(NamedTuple):
    job: Callable
    archive: dict
    columns: str
    rows: list[tuple]


def make_taxi_line(vehicle="a", clock="08:00:00", day=1, **overrides):
    return taxi_line(vehicle, f"2016-06-0{day} {clock}", **overrides)


def make_bus_line(plate="p", clock="08:00:00", **overrides):
    return bus_line(plate, f"2016-01-04 {clock}", **overrides)


def make_framed_line(address, *device_ids):
    return framed_line(*device_ids).replace("/10.0.0.1:", address)


def at(day, clock):
    return datetime.fromisoformat(f"2016-{day} {clock}")


EXAMPLES = [
    Example(
        profiles.source_file_catalog,
        {
            "taxi": {T1: ["é", ""], "FCDGPS_31-06-16.txt": ["abc"]},
            "template_files": [(T1, "taxi"), (T2, "taxi"), (T1, "tram")],
        },
        "src_file file_day listed n_lines n_bytes max_line_bytes",
        [
            (T1, JUNE_1, True, 2, 4, 2),
            (T2, JUNE_2, True, 0, 0, 0),
            ("FCDGPS_31-06-16.txt", None, False, 1, 4, 3),
        ],
    ),
    Example(
        ingest.bus_feed_ingest,
        {
            "bus": {
                BUS_FILE_JAN_4: [
                    make_bus_line("007", lon="180", speed="1e3"),
                    make_bus_line(" ", lon="180.01", speed=5),
                    "{",
                ]
            }
        },
        "vehicle_no lon speed is_fix",
        [("007", 180.0, None, True), (" ", 180.01, 5.0, False)],
    ),
    Example(
        ingest.framed_segment_ingest,
        {
            "framed": {
                "1.log": [
                    f"{HEADER}*1,a*2,b*",
                    f"{HEADER[:23]}*1,c,20160229235959,,x,,*1,d,20150229000000*end",
                    f"{HEADER}*1,e*1,*end",
                ]
            }
        },
        "segment_no address device_time fields",
        [
            (1, "10.0.0.1", None, ["1", "a"]),
            (1, None, at("02-29", "23:59:59"), ["1", "c", "20160229235959", "", "x"]),
            (2, None, None, ["1", "d", "20150229000000"]),
        ],
    ),
    Example(
        ingest.bad_line_quarantine,
        {
            "taxi": {
                T1: [
                    "  ",
                    "\t",
                    "[]",
                    '{"id":null}',
                    make_taxi_line(alt=None),
                    make_taxi_line(clock="24:00:00"),
                ]
            },
            "framed": {F7: [HEADER, HEADER[:22], f"{HEADER}*1,,x*end"]},
        },
        "feed reason field",
        [
            ("taxi", "blank", None),
            ("taxi", "not_object", None),
            ("taxi", "not_object", None),
            ("taxi", "missing_field", "time"),
            ("taxi", "null_field", "alt"),
            ("taxi", "bad_time", None),
            ("framed", "bad_header", None),
            ("framed", "no_device_id", None),
        ],
    ),
    Example(
        profiles.json_key_census,
        {
            "taxi": {
                T1: ['{"id":1,"id":null}', '{"ID":{"lat":1}}', "[]"],
                T2: ['{"\\u0069d":2}'],
            }
        },
        "json_key known n_lines n_null n_absent n_files",
        [("id", True, 2, 1, 1, 2), ("ID", False, 1, 0, 2, 1)],
    ),
    Example(
        profiles.feed_profile,
        {
            "bus": {
                BUS_FILE_JAN_4: [
                    make_bus_line("b"),
                    make_bus_line("b", vehicleId=""),
                    make_bus_line("B"),
                    make_bus_line("B"),
                    "x",
                ],
                "none": [""],
            }
        },
        "n_lines n_bad n_reports n_vehicles n_identities top_vehicle top_reports",
        [(5, 1, 4, 2, 3, "B", 2), (1, 1, 0, 0, 0, None, 0)],
    ),
    Example(
        devices.id_cut_collisions,
        {
            "framed": {
                F7: [
                    framed_line(
                        *["12345678901"] * 2, "1234567890", "123456789", "2" * 11
                    )
                ]
            }
        },
        "cut_id n_ids device_ids n_segments",
        [("1234567890", 2, ["1234567890", "12345678901"], 3)],
    ),
    Example(
        devices.embedded_id_hits,
        {"framed": {F7: [framed_line("7" * 10), f"{HEADER}*{'7' * 11} é{'7' * 10}"]}},
        "device_id n_segments n_lines n_hits n_inside",
        [("7" * 10, 1, 2, 4, 2)],
    ),
    Example(
        buses.bus_plate_conflicts,
        {
            "bus": {
                BUS_FILE_JAN_4: [
                    make_bus_line(vehicleId=n) for n in ("9", "9", "10", "10", "")
                ]
                + [make_bus_line("other")]
            }
        },
        "vehicle_id n_identities n_records is_main",
        [("9", 3, 2, False), ("10", 3, 2, True), ("", 3, 1, False)],
    ),
    Example(
        days.framed_stamp_shift,
        {
            "framed": {
                F1: [
                    f"{HEADER}*1,a,99991231235959,113.5*,a,20160228120000,*,a,20160228120000*"
                ],
                F7: [f"{HEADER}*1,a,00010105000000,7*1,a,00010106000000*end"],
            }
        },
        "shift_days n_shifted out_line",
        [
            (
                1,
                1,
                NEW_HEADER
                + "*1,a,99991231235959,113.5*,a,20160229120000,*,a,20160228120000*",
            ),
            (-5, 1, NEW_HEADER + "*1,a,00010105000000,7*1,a,00010101000000*end"),
        ],
    ),
    Example(
        screening.template_day_screening,
        {
            "taxi": {
                T1: [make_taxi_line()] * 49 + ["x"],
                T2: [make_taxi_line("a", day=2)] * 20
                + [make_taxi_line("b", "09:00:00", 2), make_taxi_line("late")],
            }
        },
        "file_day n_reports n_vehicles n_hours bad_share volume_ratio fit",
        [(JUNE_1, 49, 1, 1, 0.02, 1.4, True), (JUNE_2, 21, 2, 2, 0.0, 0.6, True)],
    ),
    Example(
        screening.feed_outages,
        {
            "taxi": {
                T1: [make_taxi_line()] * 9
                + [make_taxi_line(clock="23:30:00")] * 10
                + [make_taxi_line(clock="23:59:59")],
                T2: [
                    make_taxi_line(clock="08:14:59", day=2),
                    make_taxi_line(clock="23:44:59", day=2),
                ],
            }
        },
        "start_time end_time n_reports usual_reports",
        [(at("06-02", "23:30"), at("06-03", "00:00"), 1, 6.0)],
    ),
    Example(
        outages.outage_fill,
        {
            "taxi": {
                T1: [make_taxi_line()] * 9,
                T2: ["x"],
                T3: [make_taxi_line(day=3), make_taxi_line(clock="12:00:00", day=3)],
                T4: [make_taxi_line(day=4), make_taxi_line(clock="12:00:00", day=4)],
                "FCDGPS_05-06-16.txt": [make_taxi_line(clock="12:00:00", day=5)],
            },
            "template_files": [(T1, "taxi"), (T2, "taxi")],
        },
        "start_time template_file n_reports synthetic",
        [
            (at("06-01", "12:00"), None, 0, False),
            (at("06-02", "08:00"), T1, 9, True),
            (at("06-02", "12:00"), None, 0, False),
            (at("06-05", "08:00"), T1, 9, True),
        ],
    ),
    Example(
        profiles.spillover_profile,
        {
            "taxi": {
                T2: [
                    make_taxi_line(day=1),
                    make_taxi_line(day=2),
                    make_taxi_line(day=2),
                    make_taxi_line(day=3),
                ],
                "undated": [make_taxi_line()],
            }
        },
        "day_offset n_records n_vehicles share moved_to distorted",
        [
            (-1, 1, 1, 0.25, "previous", False),
            (0, 2, 1, 0.5, "new", False),
            (1, 1, 1, 0.25, "previous", True),
        ],
    ),
    Example(
        buses.bus_identity_history,
        {
            "bus": {
                BUS_FILE_JAN_4: [
                    make_bus_line(clock="09:00:00"),
                    make_bus_line(),
                    make_bus_line(vehicleId="x"),
                    make_bus_line(clock="09:00:00"),
                ]
            }
        },
        "version vehicle_id valid_from valid_to n_records",
        [
            (1, "id-p", at("01-04", "08:00"), at("01-04", "08:00"), 1),
            (2, "x", at("01-04", "08:00"), at("01-04", "09:00"), 1),
            (3, "id-p", at("01-04", "09:00"), None, 2),
        ],
    ),
    Example(
        profiles.fleet_turnover,
        {
            "taxi": {
                T1: [make_taxi_line("a"), make_taxi_line("b")],
                T2: ["x"],
                T4: [make_taxi_line("a"), make_taxi_line("c"), make_taxi_line("c")],
            }
        },
        "file_day prior_day n_vehicles n_joined n_left n_first_seen",
        [
            (JUNE_1, None, 2, 2, 0, 2),
            (JUNE_2, JUNE_1, 0, 0, 2, 0),
            (JUNE_4, JUNE_2, 2, 2, 0, 1),
        ],
    ),
    Example(
        resample.resample_loss,
        {
            "framed": {
                F7: [f"{HEADER}*1,a,x*1,a,x*1,a*1,a,x#*1,a,x*1,b*1,b*1,c#", "bad"]
            }
        },
        "n_bad n_trailer_frames n_segments n_devices n_vanished n_kept n_out_lines n_open_ended",
        [(1, 1, 7, 2, 1, 3, 1, 1)],
    ),
    Example(
        copies.copied_day_detection,
        {
            "taxi": {
                T1: [make_taxi_line(lat=n) for n in "1123"],
                T2: [make_taxi_line("z", day=2, lat=n, vehicleNo="z") for n in "14"],
                T3: [make_taxi_line(lat=n) for n in ("1.0", "2", "5")],
            }
        },
        "day_a day_b n_marks_a n_marks_b n_shared overlap relabelled_a relabelled_b",
        [(JUNE_1, JUNE_2, 3, 2, 1, 0.5, False, True)],
    ),
    Example(
        copies.copied_track_relink,
        {
            "taxi": {
                T1: [
                    make_taxi_line(vehicle, lat=lat)
                    for vehicle, lat in "a1 a2 a3 a4 b1 b2 b2".split()
                ],
                T2: [
                    make_taxi_line(vehicle, lat=lat)
                    for vehicle, lat in "y1 y2 y3 x2 x3 x4 x5 x6".split()
                ],
            }
        },
        "id_a id_b n_shared n_marks_a n_marks_b",
        [("a", "x", 3, 4, 5)],
    ),
    Example(
        devices.address_identity_leak,
        {
            "framed": {
                F7: [
                    make_framed_line("/2:", "a"),
                    make_framed_line("/10:", "a"),
                    make_framed_line("", "nowhere"),
                ],
                F8: [make_framed_line("/10:", "b", "a"), make_framed_line("/3:", "c")],
            }
        },
        "device_id address guessed_id n_candidates exposed",
        [
            ("a", "10", "a", 2, True),
            ("a", "10", "a", 1, True),
            ("b", "10", "a", 1, False),
            ("c", "3", None, 0, False),
        ],
    ),
    Example(
        tracks.track_jump_check,
        {
            "taxi": {
                T1: [
                    make_taxi_line(lat="23.400"),
                    make_taxi_line(lat="23.405"),
                    make_taxi_line(clock="08:00:21", lat="23.415"),
                    make_taxi_line(clock="08:00:41", lat="23.425"),
                    make_taxi_line(clock="08:00:41", lat="23.435"),
                    make_taxi_line("alone"),
                ]
            }
        },
        "vehicle n_fixes n_jumps first_jump_line_id driven_km",
        [("a", 5, 2, -2000, 1.5 * STEP_KM), ("alone", 1, 0, None, 0.0)],
    ),
    Example(
        tracks.taxi_trips,
        {
            "taxi": {
                T1: [
                    make_taxi_line(carry="1"),
                    make_taxi_line(clock="08:05:00", lon="0", lat="0"),
                    make_taxi_line(clock="08:10:00", carry="1", lat="23.41"),
                    make_taxi_line(clock="08:20:01", carry="1"),
                    make_taxi_line(clock="08:20:02", carry="01"),
                    *[make_taxi_line(clock="08:20:03", carry="1")] * 2,
                ]
            }
        },
        "start_line_id end_time end_lat n_fixes length_km",
        [
            (-5000, at("06-01", "08:10"), 23.41, 2, STEP_KM),
            (0, at("06-01", "08:20:03"), 23.4, 2, 0.0),
        ],
    ),
    Example(
        tracks.bus_stop_visits,
        {
            "bus": {
                BUS_FILE_JAN_4: [
                    make_bus_line(),
                    make_bus_line("q"),
                    make_bus_line(clock="08:10:00"),
                    make_bus_line(clock="08:20:01"),
                ]
            }
        },
        "first_line_id vehicle_no n_records dwell_seconds headway_seconds",
        [(-5000, "p", 2, 600, None), (-4000, "q", 1, 0, 0), (-2000, "p", 1, 0, 1201)],
    ),
    Example(
        grid.position_grid,
        {
            "taxi": {
                T1: [
                    make_taxi_line(lon="134.57", lat="-0.001", speed=s)
                    for s in ("0", "5", "fast")
                ]
            }
        },
        "hour_of_day cell_x cell_y n_fixes n_vehicles mean_speed",
        [(8, 13457, -1, 3, 1, 2.5)],
    ),
    Example(
        grid.day_pattern_distance,
        {
            "taxi": {
                T1: [make_taxi_line(lat=n) for n in "1112"],
                T2: [make_taxi_line(lat="2")],
                T3: [make_taxi_line()],
                T4: ["x"],
            }
        },
        "day_a day_b distance n_shared_bins",
        [(JUNE_1, JUNE_2, 0.75, 1), (JUNE_1, JUNE_3, 1.0, 0), (JUNE_2, JUNE_3, 1.0, 0)],
    ),
    Example(
        buses.bus_identity_groups,
        {
            "bus": {
                BUS_FILE_JAN_4: [
                    make_bus_line("p", vehicleId="1", vehicleCode=""),
                    make_bus_line("", vehicleId="1", vehicleCode="c"),
                    make_bus_line("q", vehicleId="2", vehicleCode="c"),
                    make_bus_line("r", vehicleId="c", vehicleCode=""),
                ]
            }
        },
        "vehicle_no group_id n_identities n_plates",
        [("p", -5000, 3, 2), ("", -5000, 3, 2), ("q", -5000, 3, 2), ("r", -2000, 1, 1)],
    ),
    Example(
        lists.id_map_chains,
        {
            "id_maps": [
                (n, "taxi", *ids)
                for n, ids in enumerate("xq xy yz ac cb bc ss".split())
            ]
        },
        "old_id final_id n_moves ring_id ring_size",
        [
            ("x", "z", 2, None, None),
            ("y", "z", 1, None, None),
            *((old_id, None, None, "b", 2) for old_id in "abc"),
            ("s", None, None, "s", 1),
        ],
    ),
    Example(
        taxis.taxi_shared_ids,
        {
            "taxi": {
                T1: [make_taxi_line(vehicleNo=plate) for plate in "qqppr"],
                T2: [make_taxi_line(), make_taxi_line()],
            }
        },
        "src_file id n_plates n_records main_plate n_main_records",
        [(T1, "a", 3, 5, "p", 2)],
    ),
    Example(
        devices.device_clock_offsets,
        {
            "framed": {
                F7: [
                    f"{HEADER}*1,a,20161207075500*1,a,20161207070000*1,b,20161207075459*end",
                    f"{HEADER}*1,c,20161207080501*1,d,20161232000000*end",
                ]
            }
        },
        "device_id n_stamped least_lag_seconds most_lag_seconds clock",
        [
            ("a", 2, 300, 3600, "right"),
            ("b", 1, 301, 301, "behind"),
            ("c", 1, -301, -301, "ahead"),
            ("d", 0, None, None, "unknown"),
        ],
    ),
    Example(
        profiles.resent_record_profile,
        {
            "taxi": {
                T2: [make_taxi_line(), make_taxi_line(), make_taxi_line("b")],
                T1: [make_taxi_line(note="ignored")],
                "A": [make_taxi_line("b")],
            }
        },
        "src_file n_records n_repeats n_seen_before n_new",
        [(T1, 1, 0, 0, 1), (T2, 3, 1, 1, 1), ("A", 1, 0, 1, 0)],
    ),
    Example(
        load_tests.day_replay_schedule,
        {
            "taxi": {
                T2: [
                    make_taxi_line(clock="09:00:00", day=2),
                    "x",
                    make_taxi_line(day=2),
                    make_taxi_line(day=1),
                    make_taxi_line(day=2),
                ]
            }
        },
        "line_no line_time send_time",
        [
            (1, at("12-02", "09:00"), at("12-02", "00:00")),
            (2, at("12-02", "08:00"), at("12-02", "08:00")),
            (3, at("12-01", "08:00"), at("12-02", "08:00")),
            (4, at("12-02", "08:00"), at("12-02", "09:00")),
        ],
    ),
    Example(
        load_tests.fleet_overlay_day,
        {
            "taxi": {
                T1: [make_taxi_line("", "09:00:00"), make_taxi_line("7000000001")],
                T2: [make_taxi_line("")],
                T3: [make_taxi_line()],
            },
            "template_files": [(T1, "taxi"), (T2, "taxi")],
        },
        "line_no template_file old_ids new_ids new_time",
        [
            (1, T2, [""], ["7000000003"], "2016-12-01 08:00:00"),
            (2, T1, ["7000000001"], ["7000000002"], "2016-12-02 08:00:00"),
            (3, T1, [""], ["7000000000"], "2016-12-02 09:00:00"),
        ],
    ),
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all examples concurrently and return their futures, keyed by job."""
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for job, contents, _, _ in EXAMPLES:
            job_dir = tmp_path_factory.mktemp(job.__name__)
            archive = write_archive(job_dir / "in", **contents)
            futures[job] = pool.submit(run_job, spark, job, archive, job_dir / "out")
    return futures


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.job.__name__)
def test_job_output_matches_expected_rows(outcomes, example):
    columns = example.columns.split()
    actual = outcomes[example.job].result().table.select(columns).to_pylist()
    assert_same_rows(
        actual, [dict(zip(columns, row, strict=True)) for row in example.rows]
    )
