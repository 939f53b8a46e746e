with wide as (
    select file, line_no, text, string_split(text, chr(9)) as f0 from wide_lines
),
padded as (
    select file, line_no, text, len(f0) > 40 as over_wide,
           case when len(f0) < 40 then list_concat(f0, list_transform(range(40 - len(f0)), lambda x: '')) else f0 end as fields
    from wide
)
select file, line_no, text, 'field_count' as reason from padded where over_wide
