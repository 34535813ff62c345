"""What :mod:`tunemill.plans.crew` returns, as plain DuckDB SQL."""

_WITH_CREWS = """
WITH document AS (SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END::json AS doc FROM crew_payloads),
rated AS (
    SELECT *, (http_status NOT BETWEEN 400 AND 599 AND json_type(doc, '$.number') IN ('BIGINT', 'UBIGINT')
               AND json_type(doc, '$.people') = 'ARRAY'
               AND len(list_filter(json_type(doc, '$.people[*]'), lambda kind: kind <> 'OBJECT')) = 0)
              IS NOT TRUE AS used_fallback
    FROM document),
crew AS (
    SELECT payload_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, used_fallback,
           CASE WHEN used_fallback THEN 12 ELSE try_cast(doc ->> '$.number' AS bigint) END AS number,
           CASE WHEN used_fallback
                THEN list_transform(range(1, 13), lambda n:
                     {'name': 'Crew ' || n, 'craft': CASE WHEN n <= 9 THEN 'Station A' ELSE 'Station B' END})
                ELSE list_transform(json_extract(doc, '$.people[*]'), lambda person:
                     {'name': person ->> '$.name', 'craft': person ->> '$.craft'}) END AS people
    FROM rated)"""

CREW_HEADCOUNTS = f"""{_WITH_CREWS}
SELECT payload_id, fetched_at, number AS number_of_people, len(people)::int AS people_listed, used_fallback FROM crew"""

CREW_GREETINGS = f"""{_WITH_CREWS}
SELECT payload_id, position, person.name AS name, person.craft AS craft,
       person.name || ' is currently in space flying on the ' || person.craft || '! Hello! :)' AS message, used_fallback
FROM (SELECT *, unnest(people) AS person, generate_subscripts(people, 1)::int AS position FROM crew)"""
