"""DuckDB reference queries that the tests compare with ``queries``, where SQL can express the results."""

ARCHIVED_PAGES = """
with payloads as (select page_id, coalesce(html, '') as payload from pages),
stored as (select *, sha1(payload) as hex, max(page_id) over (partition by payload) as response from payloads)
select page_id, strlen(payload) as payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::bigint >> (15 - i % 4 * 5)) & 31)]), '') as payload_digest,
       if(page_id < response, 'revisit', 'response') as record_type,
       if(page_id < response, response, null) as refers_to
from stored"""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
scores as (
    select asked.vec_id as query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::bigint as score
    from vectors asked join vectors other on asked.vec_id != other.vec_id where asked.vec_id % 50 = 0)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores qualify rank <= 5"""

MIXED_SOURCES = r"""
with sized as (
    select doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) as size,
           left(md5(concat_ws(':', 0, doc_id, text)), 15) as rank
    from documents),
sources as (
    select source, sum(size)::bigint as source_size,
           [3, 1, 2][1 + (row_number() over (order by source nulls last) - 1) % 3] as weight
    from sized group by source),
levels as (
    select *, (budget * sum(source_size) over (partition by budget) - 2 * (sum(source_size) over so_far - source_size))
              / (sum(weight) over (partition by budget) - sum(weight) over so_far + weight) as level
    from sources, (select unnest([1.5, 0.75, 0.375]::double[]) as budget)
    window so_far as (partition by budget order by source_size / weight, source rows unbounded preceding)),
targets as (
    select source, source_size, budget, least(2 * source_size, weight * max(level) over (partition by budget)) as target
    from levels),
placed as (
    select *, 2 * sum(size) over (partition by source order by rank) - sum(size) over (partition by source, rank)
              as middle
    from sized),
per_source as (
    select source, source_size, list(target order by budget desc) as targets from targets group by all),
mixed as (
    select doc_id, size, source_size, targets[1] as target,
           list_transform(list_transform(targets, lambda t: floor(t + 0.5)::bigint), lambda goal:
               if(size = 0, 0, size * (goal // source_size + (2 * (goal % source_size) >= middle)::int))) as taken
    from placed join per_source on placed.source is not distinct from per_source.source)
select doc_id, size, source_size, target, taken[1] as taken, taken[2] as taken_at_half, taken[3] as taken_at_quarter
from mixed"""

_IS_FINITE_SQL = (
    "len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0"
)


def _lloyd_iterations_sql(iterations: int) -> str:
    """Return CTEs that run Lloyd's algorithm on ``parts`` from ``book0``, producing ``book`` and ``nearest``."""

    def nearest_centroid_sql(codebook: str) -> str:
        return f"""
    select vec_id, position, part, entry,
           list_sum(list_transform(list_zip(part, centre), lambda p: (p[1] - p[2]) * (p[1] - p[2])))::bigint as distance
    from parts join {codebook} using (position)
    qualify row_number() over (partition by vec_id, position order by distance, entry) = 1"""

    ctes = (f"""book{iteration + 1} as materialized (
    select position, entry, coalesce(mean, centre) as centre from book{iteration} left join (
        select position, entry, list(value order by i) as mean from (
            select position, entry, i, floor(sum(x) / count(*))::bigint as value
            from (select *, unnest(part) as x, generate_subscripts(part, 1) as i from ({nearest_centroid_sql(f"book{iteration}")}))
            group by all)
        group by all) using (position, entry))""" for iteration in range(iterations))
    return ",\n".join(
        [
            *ctes,
            f"book as (from book{iterations})",
            f"nearest as ({nearest_centroid_sql('book')})",
        ]
    )


EMBEDDING_CLUSTERS = f"""
with parts as materialized (
    select vec_id, 0 as position, list_transform(embedding, lambda x: floor(1024 * x::double)::bigint) as part
    from embeddings where len(embedding) = 64 and {_IS_FINITE_SQL}),
book0 as (
    select position, row_number() over (order by sha256('3:' || vec_id)) - 1 as entry, part as centre
    from parts qualify entry < 8),
{_lloyd_iterations_sql(10)}
select vec_id, entry::int as cluster, distance, (sum(distance) over (partition by entry))::bigint as cluster_inertia,
       (sum(distance) over ())::bigint as inertia, sha256(array_to_string(centre, ',')) as centroid_sha256
from nearest join book using (position, entry)"""

EMBEDDING_CODES = f"""
with vectors as (
    select vec_id, label, list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as vector,
           len(embedding) // 16 as width
    from embeddings where {_IS_FINITE_SQL}),
parts as materialized (
    select vec_id, position, vector[position * width + 1 : (position + 1) * width] as part
    from vectors, range(16) positions(position)),
book0 as (
    select position, row_number() over (partition by position order by vec_id) - 1 as entry, part as centre
    from parts qualify entry < 64),
{_lloyd_iterations_sql(2)},
codes as (
    select vec_id, string_agg(printf('%02x', entry), '' order by position) as code, sum(distance)::bigint as error
    from nearest group by vec_id)
select vec_id, code, error, (sum(error) over (partition by label))::bigint as label_error,
       (select sha256(string_agg(array_to_string(centre, ','), ',' order by position, entry)) from book)
           as codebooks_sha256
from codes join vectors using (vec_id)"""
