"""Data modelling: normal forms and denormalized read tables over an album
table whose rows hold a list of songs, and keyed tables where a later
insert replaces an earlier one.

Input albums: ``album_id, album_name, artist_name, year, songs`` where
``songs`` is an array of ``struct<name: string, length: bigint>`` in album
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.keyed import last_write_wins
from starmill.operators.numbering import sequence_key


def first_normal_form(albums: DataFrame) -> DataFrame:
    """One row per album and song position (1-based); albums without songs
    give no rows."""
    exploded = albums.select("album_id", "album_name", "artist_name", "year",
                             F.posexplode("songs").alias("pos", "song"))
    return exploded.select("album_id", "album_name", "artist_name", "year",
                           (F.col("pos") + 1).cast("int").alias("song_position"),
                           F.col("song.name").alias("song_name"))


def second_normal_form(albums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (albums, songs). Albums: one row per album with songs.
    Songs: ``song_id`` numbered 1..N in (album_id, song_position) order,
    ``album_id``, ``song_name``. Joining them gives back the first normal
    form."""
    flat = first_normal_form(albums)
    album_rows = flat.select("album_id", "album_name", "artist_name", "year").distinct()
    songs = sequence_key(flat.select("album_id", "song_position", "song_name"), "song_id",
                         order=["album_id", "song_position"], start=1)
    return album_rows, songs.select("song_id", "album_id", "song_name", "song_position")


def third_normal_form(album_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move artists to a keyed table: (artists, albums). Artists get ids
    1..K in name order; albums keep ``artist_id``. Joining back restores
    the second-normal-form albums."""
    artists = sequence_key(album_rows.select("artist_name").distinct(), "artist_id",
                           order=[F.col("artist_name").asc_nulls_last()], start=1)
    albums = (album_rows.join(artists, album_rows["artist_name"].eqNullSafe(artists["artist_name"]))
                        .select("album_id", "album_name", "artist_id", "year"))
    return artists.select("artist_id", "artist_name"), albums


def album_lengths(albums: DataFrame) -> DataFrame:
    """Wide read table: one row per album with songs and the total length
    of its songs, artist name folded in."""
    songs = albums.select("album_id", "album_name", "artist_name", F.explode("songs").alias("song"))
    return songs.groupBy("album_id", "album_name", "artist_name").agg(
        F.sum("song.length").cast("long").alias("total_length"))


def keyed_by(albums: DataFrame, key: str, insert_order: str) -> DataFrame:
    """A table keyed by ``key`` alone, loaded in ``insert_order``: each
    later insert replaces the earlier row with the same key."""
    rows = albums.select(key, insert_order, *[c for c in ("album_name", "artist_name")
                                              if c not in (key, insert_order)])
    return last_write_wins(rows, [key], [insert_order])
