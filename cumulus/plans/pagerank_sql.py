"""DuckDB statements for the two PageRank queries, with the ten steps written out."""

_STEPS = 10
_D = 0.85


def _unrolled(edges_cte: str, node_name: str) -> str:
    parts = [edges_cte + r""", deg AS (
    SELECT s, count(*) AS deg FROM edges GROUP BY s
), nodes AS (
    SELECT node, deg.deg IS NULL AS dangling FROM (SELECT s AS node FROM edges UNION SELECT d FROM edges) x
    LEFT JOIN deg ON deg.s = x.node
), n AS (
    SELECT count(*) AS n FROM nodes
), r0 AS (
    SELECT node, dangling, 1.0 / (SELECT n FROM n) AS rank FROM nodes
)"""]
    for i in range(_STEPS):
        parts.append(f""", r{i + 1} AS (
    SELECT p.node, p.dangling,
           (1 - {_D}) / (SELECT n FROM n)
           + {_D} * (COALESCE(inc.x, 0) + (SELECT COALESCE(sum(rank), 0) FROM r{i} WHERE dangling) / (SELECT n FROM n)) AS rank
    FROM r{i} p LEFT JOIN (
        SELECT e.d AS node, sum(q.rank / g.deg) AS x
        FROM edges e JOIN deg g ON g.s = e.s JOIN r{i} q ON q.node = e.s GROUP BY e.d
    ) inc ON inc.node = p.node
)""")
    parts.append(f"\nSELECT node AS {node_name}, rank FROM r{_STEPS}\n")
    return "".join(parts)


FRIEND_PAGERANK_SQL = _unrolled(
    "WITH edges AS (SELECT DISTINCT src AS s, dst AS d FROM friend_links)", "node"
)

ARTICLE_LINK_RANK_SQL = _unrolled(
    r"""WITH edges AS (
    SELECT DISTINCT title AS s, unnest(regexp_extract_all(body, '<a href="/wiki/([^"]*)">', 1)) AS d FROM wiki_articles
)""",
    "title",
)
