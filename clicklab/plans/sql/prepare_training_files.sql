with headers as (
    select file, text as header_text, string_split(text, ' ') as header,
           list_contains(string_split(text, ' '), 'conversions') and list_contains(string_split(text, ' '), 'impressions')
           and list_contains(string_split(text, ' '), 'zone_id') and list_contains(string_split(text, ' '), 'geo') as usable
    from report_lines where line_no = 1
),
data as (
    select d.file, d.line_no, d.text, h.usable, h.header,
        case
            when h.header is null then 'missing_header'
            when len(d.fields) <> len(h.header) then 'field_count'
            when (nullif(case when list_position(h.header, 'impressions') is not null then d.fields[list_position(h.header, 'impressions')] end, '') is not null and not (regexp_full_match(nullif(case when list_position(h.header, 'impressions') is not null then d.fields[list_position(h.header, 'impressions')] end, ''), '-?[0-9]+') and try_cast(nullif(case when list_position(h.header, 'impressions') is not null then d.fields[list_position(h.header, 'impressions')] end, '') as bigint) is not null)) or (nullif(case when list_position(h.header, 'clicks') is not null then d.fields[list_position(h.header, 'clicks')] end, '') is not null and not (regexp_full_match(nullif(case when list_position(h.header, 'clicks') is not null then d.fields[list_position(h.header, 'clicks')] end, ''), '-?[0-9]+') and try_cast(nullif(case when list_position(h.header, 'clicks') is not null then d.fields[list_position(h.header, 'clicks')] end, '') as bigint) is not null)) or (nullif(case when list_position(h.header, 'campaign_clicks') is not null then d.fields[list_position(h.header, 'campaign_clicks')] end, '') is not null and not (regexp_full_match(nullif(case when list_position(h.header, 'campaign_clicks') is not null then d.fields[list_position(h.header, 'campaign_clicks')] end, ''), '-?[0-9]+') and try_cast(nullif(case when list_position(h.header, 'campaign_clicks') is not null then d.fields[list_position(h.header, 'campaign_clicks')] end, '') as bigint) is not null)) or (nullif(case when list_position(h.header, 'conversions') is not null then d.fields[list_position(h.header, 'conversions')] end, '') is not null and not (regexp_full_match(nullif(case when list_position(h.header, 'conversions') is not null then d.fields[list_position(h.header, 'conversions')] end, ''), '-?[0-9]+') and try_cast(nullif(case when list_position(h.header, 'conversions') is not null then d.fields[list_position(h.header, 'conversions')] end, '') as bigint) is not null)) or (nullif(case when list_position(h.header, 'revenue') is not null then d.fields[list_position(h.header, 'revenue')] end, '') is not null and not (regexp_full_match(nullif(case when list_position(h.header, 'revenue') is not null then d.fields[list_position(h.header, 'revenue')] end, ''), '-?[0-9]+') and try_cast(nullif(case when list_position(h.header, 'revenue') is not null then d.fields[list_position(h.header, 'revenue')] end, '') as bigint) is not null)) then 'bad_integer'
        end as reason,
        nullif(case when list_position(h.header, 'zone_id') is not null then d.fields[list_position(h.header, 'zone_id')] end, '') as zone_id, nullif(case when list_position(h.header, 'banner_id') is not null then d.fields[list_position(h.header, 'banner_id')] end, '') as banner_id, nullif(case when list_position(h.header, 'geo') is not null then d.fields[list_position(h.header, 'geo')] end, '') as geo, nullif(case when list_position(h.header, 'browser') is not null then d.fields[list_position(h.header, 'browser')] end, '') as browser, nullif(case when list_position(h.header, 'proxy') is not null then d.fields[list_position(h.header, 'proxy')] end, '') as proxy, nullif(case when list_position(h.header, 'os') is not null then d.fields[list_position(h.header, 'os')] end, '') as os,
        try_cast(nullif(case when list_position(h.header, 'impressions') is not null then d.fields[list_position(h.header, 'impressions')] end, '') as bigint) as impressions, try_cast(nullif(case when list_position(h.header, 'clicks') is not null then d.fields[list_position(h.header, 'clicks')] end, '') as bigint) as clicks, try_cast(nullif(case when list_position(h.header, 'campaign_clicks') is not null then d.fields[list_position(h.header, 'campaign_clicks')] end, '') as bigint) as campaign_clicks, try_cast(nullif(case when list_position(h.header, 'conversions') is not null then d.fields[list_position(h.header, 'conversions')] end, '') as bigint) as conversions, try_cast(nullif(case when list_position(h.header, 'revenue') is not null then d.fields[list_position(h.header, 'revenue')] end, '') as bigint) as revenue
    from (select file, line_no, text, string_split(text, ' ') as fields from report_lines where line_no >= 2) d
    left join headers h on h.file = d.file
),
kept as (
    select regexp_extract(file, 'reports/(.*)/[^/]*$', 1) as batch, regexp_extract(file, '[^/]*$') as name, * from data
    where reason is null and usable
),
mapped as (
    select 'prepared/' || batch || '/' || case name when 'train_report.txt' then 'train.tsv' else 'eval.tsv' end as file,
           conversions, impressions, zone_id, geo
    from kept where name in ('train_report.txt', 'test_report.txt')
)
select file,
       coalesce((case when conversions > 1 then 1 else conversions end)::varchar, '') || chr(9) || coalesce(impressions::varchar, '')
       || chr(9) || coalesce(zone_id, '') || chr(9) || coalesce(geo, '') as text
from mapped m, range(0, case when m.conversions > 1 then m.conversions + 1 else 1 end) as t(i)
