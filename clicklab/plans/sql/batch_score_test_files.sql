with lines as (
    select file, line_no, text, regexp_extract(file, '[^/]*$') as name,
           string_split(regexp_replace(text, '\r$', ''), chr(9)) as fields
    from example_lines
    where regexp_extract(file, '[^/]*$') in ('train.tsv', 'eval.tsv', 'test.tsv')
),
parsed as (
    select file, line_no, text, name, len(fields) as n,
           case when name = 'test.tsv' then null else (case when length(fields[1]) >= 2 and starts_with(fields[1], '"') and ends_with(fields[1], '"') then replace(substr(fields[1], 2, length(fields[1]) - 2), '""', '"') else fields[1] end) end as f_label,
           case when name = 'test.tsv' then (case when length(fields[1]) >= 2 and starts_with(fields[1], '"') and ends_with(fields[1], '"') then replace(substr(fields[1], 2, length(fields[1]) - 2), '""', '"') else fields[1] end) else (case when length(fields[2]) >= 2 and starts_with(fields[2], '"') and ends_with(fields[2], '"') then replace(substr(fields[2], 2, length(fields[2]) - 2), '""', '"') else fields[2] end) end as f_int,
           case when name = 'test.tsv' then (case when length(fields[2]) >= 2 and starts_with(fields[2], '"') and ends_with(fields[2], '"') then replace(substr(fields[2], 2, length(fields[2]) - 2), '""', '"') else fields[2] end) else (case when length(fields[3]) >= 2 and starts_with(fields[3], '"') and ends_with(fields[3], '"') then replace(substr(fields[3], 2, length(fields[3]) - 2), '""', '"') else fields[3] end) end as f_c2,
           case when name = 'test.tsv' then (case when length(fields[3]) >= 2 and starts_with(fields[3], '"') and ends_with(fields[3], '"') then replace(substr(fields[3], 2, length(fields[3]) - 2), '""', '"') else fields[3] end) else (case when length(fields[4]) >= 2 and starts_with(fields[4], '"') and ends_with(fields[4], '"') then replace(substr(fields[4], 2, length(fields[4]) - 2), '""', '"') else fields[4] end) end as f_c3
    from lines
),
checked as (
    select *,
        case
            when n <> (case when name = 'test.tsv' then 3 else 4 end) then 'field_count'
            when name <> 'test.tsv' and f_label = '' then 'label_missing'
            when name <> 'test.tsv' and not (regexp_full_match(f_label, '-?[0-9]+') and try_cast(f_label as bigint) is not null) then 'bad_integer'
            when f_int <> '' and not (regexp_full_match(f_int, '-?[0-9]+') and try_cast(f_int as bigint) is not null) then 'bad_integer'
        end as reason
    from parsed
),
accepted as (
    select file, line_no, replace(name, '.tsv', '') as split,
           case when name <> 'test.tsv' then f_label::bigint end as clicked,
           case when f_int = '' then -1 else f_int::bigint end as int_feature_1,
           f_c2 as categorical_feature_2, f_c3 as categorical_feature_3
    from checked where reason is null
),
vocab as (select distinct feature, value, id from saved_vocab),
weights as (select distinct block, slot, weight from saved_weights),
scored_in as (
    select s.*, ((x >= 0.49)::int + (x >= 0.99)::int + (x >= 1.74)::int + (x >= 2.865)::int) as bucket from (select a.file, a.line_no, a.int_feature_1 as x,
           case when v2.id >= 0 then v2.id % 10000 end as slot_2, case when v3.id >= 0 then v3.id % 10000 end as slot_3
    from accepted a
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = a.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = a.categorical_feature_3
    where a.split = 'test' ) s
),
scored as (
    select s.*, coalesce((select weight from weights where block = 'bias' and slot = 0), 0)
        + coalesce(wb.weight, 0) + coalesce(w2.weight, 0) + coalesce(w3.weight, 0) as logit
    from scored_in s
    left join weights wb on wb.block = 'bucket' and wb.slot = s.bucket
    left join weights w2 on w2.block = 'categorical_feature_2' and w2.slot = s.slot_2
    left join weights w3 on w3.block = 'categorical_feature_3' and w3.slot = s.slot_3
)
select file, line_no, logit, 1 / (1 + exp(-logit)) as probability, (1 / (1 + exp(-logit)) > 0.5)::bigint as predicted_class from scored
