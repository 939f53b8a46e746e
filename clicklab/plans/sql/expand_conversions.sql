select report_date, zone_id, banner_id, geo, browser, proxy, os, impressions, clicks, campaign_clicks, case when conversions > 1 then 1 else conversions end as conversions, revenue
from ad_reports r, range(0, case when r.conversions > 1 then r.conversions + 1 else 1 end) as t(i)
