"""Synthetic tables with far more plays than listeners and tracks, for tests that measure shuffle volume."""

from datetime import date, timedelta
from hashlib import sha512
from pathlib import Path
from random import Random

from tests.support import records, utc, write_tables

LISTENERS, TRACKS = 100, 100
PLAY_COUNT = LISTENERS * TRACKS


def write_dense_tables(output_dir: Path) -> str:
    """Write tables where each listener has a unique signup date and plays all but one rare track once, in one session."""
    track_ids = [sha512(bytes([index])).hexdigest() for index in range(TRACKS)]
    start = utc("2025-01-06")
    plays = (
        (
            user,
            track_id,
            start + timedelta(days=user % 3, minutes=position),
            start + timedelta(days=user % 3 + 1),
        )
        for user in range(LISTENERS)
        for position, track_id in enumerate(Random(user).sample(track_ids, TRACKS))
    )
    listeners = (
        (user, date(2024, 1, 1) + timedelta(user)) for user in range(LISTENERS)
    )
    songs = ((track_id, track_id[:8], "pop", 1000) for track_id in track_ids[1:])
    return write_tables(
        output_dir,
        plays=records(
            "user_id track_id listen_time landed_at", *plays, (0, "rare", start, start)
        ),
        listeners=records("user_id created_at", *listeners),
        songs=records("track_id track_name track_genre duration_ms", *songs),
    )
