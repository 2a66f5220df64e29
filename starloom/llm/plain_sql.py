"""What two of the reports return, as DuckDB SQL over the corpus tables. The tests compare the two."""

RULE_VERDICTS = r"""
with texts as (select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
                      [line for line in string_split(body, chr(10))
                       if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
               from documents),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
windows as (select doc_id, place, string_agg(word, ' ') over eight as passage from placed
            window eight as (partition by doc_id order by place rows between current row and 7 following)
            qualify count(*) over eight = 8),
repeats as (select doc_id, count(distinct place + step) as n_repeat_words
            from (from windows qualify count(*) over (partition by doc_id, passage) > 1), range(8) steps(step)
            group by doc_id),
measured as (select doc_id, len(words) as n_words,
                    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
                    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
                    len(lines) - len(list_distinct(lines)) as n_dup_lines,
                    coalesce(n_repeat_words, 0) as n_repeat_words, len(lines) as n_lines,
                    length(regexp_replace(body, '[^\pL\pM]', '', 'g')) as n_letters,
                    len(regexp_extract_all(body, '\p{Lu}')) as n_capitals,
                    len(regexp_extract_all(body, '[.!?。！？]')) as n_sentence_ends
             from texts left join repeats using (doc_id)),
judged as (select *, (n_words < 20)::bigint + 2 * (100 * n_repeat_words > 30 * n_words)::int
                     + 4 * (5 * n_symbols > n_words)::int + 8 * (2 * n_capitals > n_letters)::int
                     + 16 * (5 * n_letters < 3 * word_chars)::int + 32 * (10 * n_dup_lines > 3 * n_lines)::int
                     + 64 * (word_chars not between 3 * n_words and 12 * n_words)::int
                     + 128 * (n_words < 3 * n_lines)::int
                     + 256 * (n_words > 200 * (n_sentence_ends + 1))::int as failed_rules
           from measured)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_rules % 4 > 0 as base_failed,
       failed_rules % 16 = 0 and bit_count(failed_rules) <= 1 as kept, failed_rules, 'v2' as policy_version
from judged
"""

CONTAMINATED_DOCUMENTS = r"""
with texts as (select 'document' as side, doc_id as id, text from documents
               union all select distinct 'item', item_id, text from benchmark where item_id is not null),
worded as (select side, id, regexp_extract_all(regexp_replace(lower(text), '[^\pL\pM\pN\x20\x09-\x0D]', '', 'g'),
                                               '[^\x20\x09-\x0D]+') as words
           from texts),
placed as (select side, id, unnest(words) as word, generate_subscripts(words, 1) as place from worded),
shingles as (select distinct side, id, string_agg(word, ' ') over five as shingle from placed
             window five as (partition by side, id order by place rows between current row and 4 following)
             qualify count(*) over five = 5),
items as (select id as item_id, shingle, count(*) over (partition by id) as size from shingles where side = 'item'),
leaks as (select id as doc_id, item_id, count(*) / size as share from shingles join items using (shingle)
          where side = 'document' group by id, item_id, size having share >= 0.5)
select doc_id, count(item_id) > 0 as contaminated,
       coalesce(list(item_id order by item_id) filter (item_id is not null), []) as item_ids,
       coalesce(max(share), 0) as containment
from documents left join leaks using (doc_id) group by doc_id
"""
