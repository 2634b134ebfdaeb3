-- Word, symbol, line and repetition counts of every document, for DuckDB.
with texts as (
  select row_number() over () as row_id, doc_id, coalesce(text, '') as text from documents
), worded as (
  select *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words,
         list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) as lines
  from texts
), runs as (
  select row_id, unnest(range(1, len(words) - 1)) as first_word, words from worded where len(words) > 2
), keyed as (
  select row_id, first_word, list_slice(words, first_word, first_word + 2) as run from runs
), repeated as (
  select row_id, first_word from (select *, count(*) over (partition by row_id, run) as n from keyed) where n > 1
), covered as (
  select row_id, count(distinct first_word + step) as n from repeated, (select unnest([0, 1, 2]) as step) group by row_id
)
select doc_id, len(words)::bigint as n_words,
       coalesce(list_sum(list_transform(words, lambda x: length(x))), 0)::bigint as word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g'))::bigint as n_symbols,
       (len(lines) - len(list_distinct(lines)))::bigint as n_dup_lines,
       coalesce(n, 0)::bigint as n_repeat_words,
       len(words) < 50 or 100 * coalesce(n, 0) > 50 * len(words) as base_failed
from worded left join covered using (row_id)
