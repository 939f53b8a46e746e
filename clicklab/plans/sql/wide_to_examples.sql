with wide as (
    select file, line_no, text, string_split(text, chr(9)) as f0 from wide_lines
),
padded as (
    select file, line_no, text, len(f0) > 40 as over_wide,
           case when len(f0) < 40 then list_concat(f0, list_transform(range(40 - len(f0)), lambda x: '')) else f0 end as fields
    from wide
),
cut as (
    select file, line_no, (case when length(fields[1]) >= 2 and starts_with(fields[1], '"') and ends_with(fields[1], '"') then replace(substr(fields[1], 2, length(fields[1]) - 2), '""', '"') else fields[1] end) as f_label, (case when length(fields[2]) >= 2 and starts_with(fields[2], '"') and ends_with(fields[2], '"') then replace(substr(fields[2], 2, length(fields[2]) - 2), '""', '"') else fields[2] end) as f_int, (case when length(fields[15]) >= 2 and starts_with(fields[15], '"') and ends_with(fields[15], '"') then replace(substr(fields[15], 2, length(fields[15]) - 2), '""', '"') else fields[15] end) as f_c2, (case when length(fields[16]) >= 2 and starts_with(fields[16], '"') and ends_with(fields[16], '"') then replace(substr(fields[16], 2, length(fields[16]) - 2), '""', '"') else fields[16] end) as f_c3
    from padded where not over_wide
)
select file, line_no, f_label::bigint as clicked, case when f_int = '' then -1 else f_int::bigint end as int_feature_1,
       f_c2 as categorical_feature_2, f_c3 as categorical_feature_3
from cut
where f_label <> '' and (regexp_full_match(f_label, '-?[0-9]+') and try_cast(f_label as bigint) is not null) and (f_int = '' or (regexp_full_match(f_int, '-?[0-9]+') and try_cast(f_int as bigint) is not null))
