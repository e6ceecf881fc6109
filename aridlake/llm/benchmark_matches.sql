with doc_terms as (
  select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from documents),
item_terms as (
  select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from benchmark),
frequencies as (select doc_id, term, count(*) as tf from doc_terms group by all),
lengths as (select doc_id, count(*) as n from doc_terms group by all),
corpus as (select count(*) as documents, sum(n)::bigint as terms from lengths),
holding as (select term, count(*) as df from frequencies group by all),
scores as (
  select item_id, doc_id, sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::bigint
                              * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // terms))))::bigint as score
  from item_terms join holding using (term) join frequencies using (term) join lengths using (doc_id), corpus
  group by all)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 20
