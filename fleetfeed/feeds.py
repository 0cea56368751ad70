"""File naming conventions and vehicle identity columns for the three feeds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """File naming and schema of a feed.

    Daily file names consist of `file_prefix`, the date in `file_date_format` and `file_suffix`.
    `identity` lists the columns that identify a sender, vehicle key first. `fields` lists a JSON
    feed's keys in serialization order. `free_text` lists the fields that often contain quotes.
    """

    name: str
    file_prefix: str
    file_date_format: str
    file_suffix: str
    identity: tuple[str, ...]
    fields: tuple[str, ...] = ()
    free_text: tuple[str, ...] = ()

    @property
    def vehicle(self) -> str:
        return self.identity[0]

    @property
    def is_json(self) -> bool:
        return bool(self.fields)


# File names and JSON keys are dictated by upstream producers and downstream consumers.
TAXI = Feed(
    name="taxi",
    file_prefix="FCDGPS_",
    file_date_format="dd-MM-yy",
    file_suffix=".txt",
    identity=("id",),
    fields=(
        "id",
        "time",
        "lon",
        "speed",
        "dir",
        "status",
        "alt",
        "vehicleType",
        "carry",
        "vehicleNo",
        "lat",
    ),
)
BUS = Feed(
    name="bus",
    file_prefix="BUSGPS_",
    file_date_format="dd-MM-yy",
    file_suffix=".txt",
    identity=("vehicleNo", "vehicleId", "vehicleCode"),
    fields=(
        "lastPosition",
        "time",
        "lon",
        "vehicleId",
        "speed",
        "currentStop",
        "vehicleCode",
        "is_link_up",
        "routeName",
        "vehicleNo",
        "lat",
    ),
    free_text=("currentStop", "routeName"),
)
FRAMED = Feed(
    name="framed",
    file_prefix="FcdBusProxyMessage.",
    file_date_format="yyyy-MM-dd",
    file_suffix=".log",
    identity=("device_id",),
)

JSON_FEEDS = (TAXI, BUS)
ALL_FEEDS = (TAXI, BUS, FRAMED)


def feed_named(name: str) -> Feed:
    """Look up a feed by name."""
    for feed in ALL_FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(
        f"unknown feed {name!r}; choose from {[feed.name for feed in ALL_FEEDS]}"
    )
