"""DuckDB statements of what the exact corpus queries return, over views named like the tables."""

from __future__ import annotations

# Distances between the sources of a language and the terms that mark each source.
SOURCE_DIVERGENCE_SQL = r"""
with docs as (
    select row_number() over () as row_no, coalesce(lang, '') as lang, coalesce(source, '') as source, coalesce(text, '') as text from documents
), uses as (
    select row_no, lang, source,
        unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from docs
), kept as (
    select lang, term, count(*) as lang_count from uses group by lang, term having count(distinct row_no) >= 3
), langs as (
    select lang, count(*) as v, sum(lang_count) + count(*) as lang_total from kept group by lang
), counts as (
    select u.lang, u.source, u.term, count(*) as n from uses u join kept k on u.lang = k.lang and u.term = k.term group by all
), sources as (
    select distinct lang, source from docs
), totals as (
    select s.lang, s.source, coalesce(sum(c.n), 0) as total from sources s left join counts c on s.lang = c.lang and s.source = c.source group by all
), cells as (
    select t.lang, t.source, k.term, coalesce(c.n, 0) as n,
        1 + (1000000000::hugeint * (coalesce(c.n, 0) + 1)) // (t.total + l.v)::hugeint as p,
        1 + (1000000000::hugeint * (k.lang_count + 1)) // l.lang_total::hugeint as q
    from totals t join langs l on t.lang = l.lang join kept k on t.lang = k.lang
        left join counts c on c.lang = t.lang and c.source = t.source and c.term = k.term
), pairs as (
    select a.lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // b.p) as value
    from cells a join cells b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all
), every_pair as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(p.value, 0) as value
    from sources a join sources b on a.lang = b.lang and a.source <> b.source
        left join pairs p on p.lang = a.lang and p.source = a.source and p.item = b.source
), ranked as (
    select *, row_number() over (partition by lang, source, part order by value desc, encode(item)) as rank
    from (select * from every_pair union all select lang, source, 'term', term, (p - q) * (p - q) // q from cells where n > 0 and p > q)
)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 200
"""

# The ten documents that match each benchmark item's terms best.
BENCHMARK_MATCHES_SQL = r"""
with docs as (
    select doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') as terms,
        row_number() over () as row_no
    from documents where text is not null
), sizes as (
    select row_no, doc_id, len(terms) as n from docs where len(terms) > 0
), whole as (
    select count(*)::bigint as docs, sum(n)::bigint as terms from sizes
), items as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark where text is not null
), uses as (
    select row_no, term, count(*) as tf from (select row_no, unnest(terms) as term from docs) where term in (select term from items) group by all
), weights as (
    select term, floor(1000 * ln((2 * docs + 2)::double / (2 * df + 1)))::bigint as w from (select term, count(*) as df from uses group by term), whole
), scores as (
    select item_id, s.doc_id, row_no, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::bigint as score
    from items join uses using (term) join weights using (term) join sizes s using (row_no), whole
    group by all
)
select item_id, rank::int as rank, doc_id, score
from (select *, row_number() over (partition by item_id order by score desc, doc_id) as rank from scores where score > 0 and doc_id is not null)
where rank <= 10
"""

# The five largest inner products of whole-number vectors, for every fiftieth embedding.
LARGEST_PRODUCTS_SQL = """
with whole as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as v
    from embeddings
    where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), vectors as (
    select vec_id, min(v) as v from whole where vec_id is not null group by vec_id
), scores as (
    select q.vec_id as query_id, c.vec_id, list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2]))::bigint as score
    from vectors q join vectors c on q.vec_id <> c.vec_id where q.vec_id % 50 = 0
)
select query_id, rank::int as rank, vec_id, score
from (select *, row_number() over (partition by query_id order by score desc, vec_id) as rank from scores)
where rank <= 5
"""
