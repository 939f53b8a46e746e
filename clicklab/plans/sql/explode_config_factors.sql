with per_id as (
    select id, count(*) as rows, max(value) as value from experiment_configs group by id
),
checked as (
    select id,
        case
            when rows > 1 then 'duplicate_id'
            when value is null then 'null_value'
            when not json_valid(value) or json_type(value) <> 'OBJECT' then 'bad_json'
            when json_extract(value, '$.factors') is null then 'missing_factors'
            when json_type(json_extract(value, '$.factors')) <> 'ARRAY'
                 or not coalesce(list_bool_and(list_transform(json_extract(value, '$.factors[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
                then 'bad_factors'
            else 'ok'
        end as status,
        value
    from per_id
),
valid as (
    select id, status, case when status = 'ok' then json_extract_string(value, '$.factors[*]') end as factors from checked
),
exploded as (
    select id, unnest(range(0, len(list_concat(['impressions', 'clicks', 'conversions', 'revenue'], factors)))) as position, unnest(list_concat(['impressions', 'clicks', 'conversions', 'revenue'], factors)) as name from valid where status = 'ok'
)
select id, position::int as position, name, case when name in ('conversions', 'impressions', 'clicks', 'campaign_clicks', 'revenue') then 'integer'
            when name in ('zone_id', 'banner_id', 'geo', 'browser', 'proxy') then 'categorical' else 'unknown' end as kind from exploded
