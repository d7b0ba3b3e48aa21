"""Reference DuckDB SQL for the queries with exact results. Each reads from a view named ``documents``."""

LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES_SQL = f"""
with normalized as (select doc_id, {LOWERCASE_TEXT_SQL} as content from documents)
select doc_id,
       max(doc_id) over copies as keep_id,
       count(*) over copies as group_size,
       doc_id is not distinct from max(doc_id) over copies as kept,
       sha256(content) as text_sha256
from normalized
window copies as (partition by content)
"""

NEAR_DUPLICATES_SQL = f"""
with recursive
split as (select doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, {WORD_PATTERN_SQL}) as words from documents),
placed as (select doc_id, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place from split),
runs as (
    select *, string_agg(word, ' ') over (partition by doc_id order by place rows between current row and 4 following)
        as shingle
    from placed
),
shingles as (select distinct doc_id, shingle from runs where place <= greatest(n_words - 5, 0)),
sizes as (select doc_id, count(shingle) as n_shingles from split left join shingles using (doc_id) group by doc_id),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as n_shared
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by all
),
links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
),
reach(doc_id, reached) as (
    select doc_id, doc_id from sizes
    union
    select doc_id, other from reach join links on one = reached
)
select doc_id, n_shingles, min(reached) as component_id, doc_id = min(reached) as kept
from sizes join reach using (doc_id)
group by doc_id, n_shingles
"""

REPEATED_PASSAGES_SQL = f"""
with
split as (select doc_id, regexp_extract_all(coalesce(text, ''), {WORD_PATTERN_SQL}) as words from documents),
placed as (select doc_id, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place from split),
runs as (
    select *, string_agg(word, ' ') over (partition by doc_id order by place rows between current row and 12 following)
        as run
    from placed
),
judged as (select *, place + 13 <= n_words and doc_id > min(doc_id) over (partition by run) as repeats from runs),
covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows between 12 preceding and current row)
        as removed
    from judged
)
select doc_id,
       count(word) as n_words,
       count(*) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from (select doc_id from split) left join covered using (doc_id)
group by doc_id
"""
