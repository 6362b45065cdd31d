"""Edge-case input tables. All rows, addresses and malformed text are synthetic."""

import random

from tests.building import (
    timestamp_at,
    plot_page,
    plot_url,
    make_scraped_record,
    title_page,
    title_url,
)

MAX_BIGINT = 2**63 - 1
NAN, INF = float("nan"), float("inf")
_TRICKY_TEXT = ' "Quoted", back\\slash /\r\nline\rbreaks\n\t\x7f\x01 é 🎬   '

MOVIES = [
    (-5, "Negative id", "Drama|Drama||War"),
    (1, "Red Lamp (1999)", "Drama|Comedy"),
    (2, None, "Drama"),
    (3, "No genres", None),
    (4, "Sentinel", "(no genres listed)"),
    (5, "", ""),
    (6, "Shares an id", "drama| War"),
    (7, "Lost its zeros", "|War"),
    (8, "Unlinked", "War"),
    (9, "Null link", "War"),
    (10, "Only incomplete records", "War"),
    (MAX_BIGINT, "Largest id", "Comedy|(no genres listed)"),
    *[(n, f"Filler {n}", "Drama") for n in range(20, 75)],
]
LINKS = [
    *[(n, f"{abs(n):07d}", None) for n in (1, 2, 3, 4, 5, 10, *range(20, 75))],
    (-5, "", "9"),
    (6, "0000001", "9"),
    (7, "1", "9"),
    (9, None, None),
    (99, "0000099", None),
    (MAX_BIGINT, "12345678", "9"),
]
RECORDS = [
    make_scraped_record(1, "0000001", "Outdated"),
    make_scraped_record(
        2, "0000001", "Red Lamp", genres=["Drama", None, "DRAMA", "Sci-Fi", "ÉPICO", ""]
    ),
    make_scraped_record(3, "0000001", "Newest but incomplete", poster=None),
    make_scraped_record(4, "0000002", "Listed without a title"),
    make_scraped_record(5, "0000003", "Listed without genres"),
    make_scraped_record(
        6, "0000004", "CAFÉ Жук 🎬_x", release_year="1990–1994", score="7,4", genres=[]
    ),
    make_scraped_record(
        7, "0000005", "", release_year="", poster="", score="", summary="", runtime=""
    ),
    make_scraped_record(8, "0000010", None),
    make_scraped_record(9, "0000010", "Still incomplete", genres=None),
    make_scraped_record(
        10,
        "12345678",
        _TRICKY_TEXT,
        summary="🎬" * 120,
        score="10",
        release_year="2009",
    ),
    make_scraped_record(
        11,
        "",
        "aaaaaaaaaaaa redlampshades",
        score="7.5\n",
        release_year="199",
        genres=[None],
    ),
    *[
        make_scraped_record(n, f"{n:07d}", f"Lamp {n}", release_year=str(1969 + n))
        for n in range(20, 42)
    ],
]


def _title_and_plot_fetches(
    external_id: str, missing_field: str | None = None
) -> list[tuple]:
    return [
        (
            title_url(external_id),
            timestamp_at(1),
            200,
            title_page(f"Page {external_id}", missing_field),
        ),
        (
            plot_url(external_id),
            timestamp_at(1),
            200,
            plot_page(f"Plot &amp; {external_id}"),
        ),
    ]


_FETCHES = [
    (
        title_url("0000001"),
        timestamp_at(9),
        500,
        title_page("Newest, stored <i>first</i>"),
    ),
    *_title_and_plot_fetches("0000001"),
    *_title_and_plot_fetches("0000002"),
    *_title_and_plot_fetches(""),
    *_title_and_plot_fetches("0000020"),
    (
        title_url("0000020"),
        timestamp_at(1),
        None,
        title_page("Same time, stored later"),
    ),
    *_title_and_plot_fetches("0000021"),
    (title_url("0000021"), timestamp_at(2), 200, None),
    *_title_and_plot_fetches("0000022"),
    (plot_url("0000022"), timestamp_at(2), 429, "<h1>Too many requests</h1>"),
    *_title_and_plot_fetches("0000050"),
    *_title_and_plot_fetches("0000074"),
    *_title_and_plot_fetches("0000023")[:1],
    *_title_and_plot_fetches("0000024")[1:],
    *_title_and_plot_fetches("0000030", "title"),
    *_title_and_plot_fetches("0000031", "release_year"),
    *_title_and_plot_fetches("0000032", "runtime"),
    *_title_and_plot_fetches("0000033", "genres"),
    *_title_and_plot_fetches("0000034", "poster"),
    *_title_and_plot_fetches("0000035", "score"),
    (
        title_url("0000024") + "?from=list",
        timestamp_at(1),
        200,
        title_page("With a query"),
    ),
    (
        "https://other.example/title/tt0000024/",
        timestamp_at(1),
        200,
        title_page("Another site"),
    ),
    ("/", timestamp_at(1), 200, ""),
]
MOVIE_PAGES = [(row_id, *fetch) for row_id, fetch in enumerate(_FETCHES)]
PAGES = [
    (1, None, None),
    (2, "https://other.example/", "<nav><a href=/a>A<a>B</nav><p><b>Open"),
]

_CSV_FILES = {
    "a/ratings.csv": [
        "7,7,1.0,1",
        "userId,movieId,rating,timestamp",
        "",
        "1,1,4.0,1",
        "1,1,4,1",
        "1,1,4.5,not a time",
        '"2","3","0.5",""',
        f"{MAX_BIGINT},000000000000000000000001,5.0,1",
        f"{MAX_BIGINT + 1},1,5.0,1",
        "-1,1,5.0,1",
        "+1,1,5.0,1",
        "١,1,5.0,1",
        "1,,5.0,1",
        *[
            f"1,2,{invalid_rating},1"
            for invalid_rating in (
                "NaN",
                " 4.0",
                "4.",
                ".5",
                "4e0",
                "5.5",
                "0",
                "",
                "3,5",
            )
        ],
        '1,2,"4.0\n",1',
        '1,2,4.0,"open',
        '1,2,4"0,1',
        '1,2,"4.0"x,1',
        "1,2,4.0",
        " ",
    ],
    "b/c/ratings.csv": ["\N{BOM}userId,movieId,rating,timestamp", "1,1,4.50,2"],
    "a/movies.csv": [
        "movieId,title,genres",
        '1,"Say ""Hi"", Bob (1999)",Drama|War',
        '2,"",',
        '3,"""",""""""',
        '4,"back\\", Жук 🎬 ',
        '5, "padded quote",x',
        "6,too,many,fields",
        '7,",",","',
    ],
    "a/links.csv": [
        "movieId,externalId,altId",
        "1,0000001,",
        "1,0000001,",
        "x,1,1",
        '2,"",007',
    ],
    "a/tags.csv": [
        "userId,movieId,tag,timestamp",
        "1,2, Mixed Case ,0",
        "1,2,,9999999999",
        "1,2,late,10000000000",
        "1,2,early,-1",
        '1,2,"' + 'long, ""tag"" ' * 20_000 + '",1',
    ],
    "ratings.csv": ["header", "9,9,3.0,1"],
    "a/old-ratings.csv": ["header", "broken"],
}
_LINES = [
    (path, *line) for path, lines in _CSV_FILES.items() for line in enumerate(lines, 1)
]
CSV_LINES = [(row_id, *line) for row_id, line in enumerate(_LINES)]

RATINGS = [
    (1, 1, 4.0, 10),
    (1, 1, 4.0, 10),
    (1, 1, 2.0, 10),
    (1, 1, 5.0, None),
    (1, 1, NAN, 99),
    (1, 2, 0.5, None),
    (1, 2, 1.25, None),
    (1, 404, 5.0, 1),
    *[(2, 3, rating, 1) for rating in (None, NAN, INF, -INF, 0.49, 5.01, -0.0)],
    (3, 404, 3.0, -1),
    (MAX_BIGINT, MAX_BIGINT, 5.0, MAX_BIGINT),
    (-MAX_BIGINT, -5, 3.5, 0),
    *[(4, movie_id, 3.0, 5) for movie_id, _, _ in MOVIES if movie_id not in (21, 22)],
    *[
        (5, movie_id, 1 + movie_id % 5, 5)
        for movie_id in (404, *[movie[0] for movie in MOVIES])
    ],
]
APP_USERS = [
    (1, 1, "a@example.org", timestamp_at(2), timestamp_at(3)),
    (2, 1, "b@example.org", timestamp_at(1), None),
    (3, None, "c@example.org", timestamp_at(1), None),
    (4, 2, "d@example.org", timestamp_at(1), None),
    (5, 4, "e@example.org", timestamp_at(1), timestamp_at(99)),
    (6, MAX_BIGINT, "f@example.org", timestamp_at(1), None),
    (7, 8, "g@example.org", timestamp_at(1), timestamp_at(0)),
]
_EVENTS = [
    (timestamp_at(5), 1, 1, 2, "update"),
    (timestamp_at(1), 1, 1, 5, "update"),
    (timestamp_at(3), 1, 1, 3, "update"),
    (timestamp_at(3), 1, 1, 4, "add"),
    (timestamp_at(3), 1, 1, 4, "add"),
    (timestamp_at(6), 1, 1, 6, "update"),
    (timestamp_at(4), 1, 2, 1, "update"),
    (timestamp_at(4), 1, 3, None, "add"),
    (timestamp_at(5), 1, 3, 3, "update"),
    (timestamp_at(4), 1, None, 3, "add"),
    (timestamp_at(4), 1, 4, 0, "add"),
    (timestamp_at(4), 1, 5, 3, "delete"),
    (timestamp_at(4), 1, 5, 3, "ADD"),
    (timestamp_at(23.99), 77, 404, 1, "add"),
    (timestamp_at(-500_000), MAX_BIGINT, MAX_BIGINT, 5, "add"),
    *[(timestamp_at(10), 4, movie_id, 5, "add") for movie_id in (1, 20, 21, 404)],
    *[(timestamp_at(hour), 4, 23, 2, "add") for hour in (30, 24)],
    *[(timestamp_at(n), 8, 20 + n, 1 + n % 5, "add") for n in range(9, 0, -1)],
]
RATING_EVENTS = [(event_id, *event) for event_id, event in enumerate(_EVENTS)]
RATING_EVENTS += RATING_EVENTS[::3]

_ANSWERS = [
    "n",
    None,
    "",
    " 4 ",
    "\t4",
    "4\n",
    "0.5",
    "5.0",
    "5.01",
    "4,5",
    "nan",
    "04",
    *"123",
]
QUIZ_ANSWERS = [
    *[
        (n, 1, 1 + n % 2, answer, timestamp_at(-n))
        for n, answer in reversed(list(enumerate(_ANSWERS)))
    ],
    (100, 2, 1, "N", timestamp_at(0)),
    (101, MAX_BIGINT, 3, "3.5", timestamp_at(0)),
    (102, 9, 20, "2", timestamp_at(0)),
    (103, 9, 999, "2", timestamp_at(0)),
]

_GENRES = (None, "drama", "Drama", "", "sci", "sci-fi", "épico")
_SEARCHES = (
    None,
    "",
    "!!",
    "A",
    "mp",
    " LAMP ",
    "red lamp",
    "lamp2",
    "café",
    "cafe",
    "жук_x",
    "_",
)
_LONG_SEARCHES = (
    "a" * 12,
    "a" * 13,
    "redlampshades",
    "redlampshadez",
    "dlampshad",
    "x" * 5_000,
)
_REQUESTS = [
    *[
        (timestamp_at(0), None, "movies", genre, text, None)
        for genre in _GENRES
        for text in _SEARCHES
    ],
    *[(timestamp_at(0), None, "ask", None, text, 1) for text in _LONG_SEARCHES],
    *[
        (timestamp_at(3), 1, "movies", None, None, page)
        for page in (-(2**31), 0, 1, 4, 5, 2**31 - 1)
    ],
    *[
        (timestamp_at(hour), 4, route, "drama", None, 1)
        for hour in (9, 10, 24)
        for route in ("ask", "home")
    ],
    (timestamp_at(0), 12345, "movies", None, "lamp", 3),
]
BROWSE_REQUESTS = [
    (request_id, *request) for request_id, request in enumerate(_REQUESTS)
]


def _vector(seed: int) -> list[float]:
    """Generate a vector of multiples of 1/8, so sums and ties are exact in any summation order."""
    rng = random.Random(seed)
    return [rng.randint(0, 8) / 8 for _ in range(20)]


_INVALID_VECTORS = [[], [1.0] * 19, [1.0] * 21]
_INVALID_VECTORS += [[1.0] * 19 + [value] for value in (None, NAN, INF, -INF)]
USER_FACTORS = [
    *[(user_id, _vector(user_id)) for user_id in (1, 4, 5, MAX_BIGINT)],
    (3, [0.0] * 20),
    (-MAX_BIGINT, [-1.0] * 20),
    *zip((2, 8, 77, 100, 101, 102, 103), _INVALID_VECTORS),
]
MOVIE_FACTORS = [
    *[
        (movie_id, _vector(movie_id % 7))
        for movie_id in (-5, 1, 2, 4, 6, MAX_BIGINT, *range(20, 40))
    ],
    (404, [2.0] * 20),
    *zip((3, 5, 40, 41, 42, 43, 44), _INVALID_VECTORS),
]

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "movie_links": LINKS,
    "csv_lines": CSV_LINES,
    "movie_pages": MOVIE_PAGES,
    "pages": PAGES,
    "scraped_records": RECORDS,
    "app_users": APP_USERS,
    "rating_events": RATING_EVENTS,
    "quiz_answers": QUIZ_ANSWERS,
    "browse_requests": BROWSE_REQUESTS,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
}
