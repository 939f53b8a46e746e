select conversions as clicked, impressions as int_feature_1, zone_id as categorical_feature_2, geo as categorical_feature_3
from ad_reports
