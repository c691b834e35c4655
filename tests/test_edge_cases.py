"""Small invented inputs with the awkward rows the jobs must handle."""

from reelmart.plans import movies, tags
from reelmart.sources import movie_lines as ml

# Invented movie lines: header, quoted comma, repeated genre with a trailing
# pipe, no genres, an empty genre field, an empty token between pipes.
LINES = [
    "movieId,title,genres",
    '1,Paper Moonrise (2001),Drama|Comedy',
    '2,"Harbor, The (1999)",Drama',
    "3,Echo (2010),Drama|Drama|",
    "4,Static (2015),(no genres listed)",
    "5,Untagged,",
    "6,Gap (2003),Comedy||Noir",
    ",,,",
    "",
    "7,Tail (2004),Drama\r",
]


def _lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id bigint, line string")


def test_sorted_genre_counts(spark):
    got = movies.genre_counts_sorted(_lines(spark)).orderBy("pos").collect()
    assert [(r.genre, r["count"], r.pos) for r in got] == [
        ("(no genres listed)", 1, 1), ("Drama\r", 1, 2), ("Noir", 1, 3), ("Untagged", 1, 4), ("genres", 1, 5),
        ("", 2, 6), ("Comedy", 2, 7), ("Drama", 4, 8)]


def test_raw_and_csv_readings(spark):
    raw = {r.line_id: r for r in movies.movies_raw(_lines(spark)).collect()}
    assert (raw[0].movieId, raw[0].title, raw[0].genres) == (None, "title", "genres")
    assert raw[2].title == '"Harbor'
    assert (raw[8].movieId, raw[8].title, raw[8].genres) == (None, None, None)
    assert (raw[7].movieId, raw[7].title, raw[7].genres) == (None, "", "")
    assert raw[9].genres == "Drama\r"
    csv = {r.line_id: r for r in movies.movies_csv(_lines(spark)).collect()}
    assert set(csv) == {1, 2, 3, 4, 5, 6, 9}
    assert csv[2].title == "Harbor, The (1999)" and csv[5].genres == "" and csv[9].genres == "Drama"
    latest = {r.movieId: r.genre_set for r in ml.latest_movies(_lines(spark)).collect()}
    assert latest[3] == ["Drama"] and latest[6] == ["Comedy", "Noir"] and latest[5] == []


# Invented tag documents: numeric and string tags, a string userId, a missing tag.
DOCS = [
    '{"userId":5,"movieId":2,"tag":"quiet"}',
    '{"userId":6,"movieId":2,"tag":"quiet"}',
    '{"userId":99,"movieId":10,"tag":"quiet"}',
    '{"userId":100,"movieId":3,"tag":"quiet"}',
    '{"userId":7,"movieId":4,"tag":"Quiet"}',
    '{"userId":8,"movieId":5,"tag":1984}',
    '{"userId":200,"movieId":6,"tag":"1984"}',
    '{"userId":"9","movieId":7,"tag":"loud"}',
    '{"userId":9,"movieId":8}',
    '{"userId":9,"movieId":11.0,"tag":"float"}',
    '{"userId":9,"movieId":1.0E7,"tag":"big"}',
    '[{"tag":"array"}]',
]


def _docs(spark):
    return spark.createDataFrame([(f"{i:024x}", d) for i, d in enumerate(DOCS)], "doc_id string, doc string")


def test_tag_index_and_early_users(spark):
    full = {r.tag: r.movie_ids for r in tags.movie_ids_by_tag(_docs(spark)).collect()}
    assert full == {"1984": "5, 6", "Quiet": "4", "loud": "7", "quiet": "10, 2, 3", "float": "11.0",
                    "big": "10000000.0"}
    early = {r.tag: r.movie_ids for r in tags.movie_ids_by_tag_early_users(_docs(spark)).collect()}
    assert early == {"1984": "5", "Quiet": "4", "quiet": "10, 2", "float": "11.0", "big": "10000000.0"}
    counts = {r.tag: r.docs for r in tags.tag_counts_sorted(_docs(spark)).collect()}
    assert counts["quiet"] == 4 and "array" not in counts
