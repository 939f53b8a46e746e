select split || '.tsv' as file,
    case when split = 'test'
         then coalesce(int_feature_1::varchar, '') || chr(9) || coalesce(case when regexp_matches(categorical_feature_2, '[\t"\r\n]') then '"' || replace(categorical_feature_2, '"', '""') || '"' else categorical_feature_2 end, '') || chr(9) || coalesce(case when regexp_matches(categorical_feature_3, '[\t"\r\n]') then '"' || replace(categorical_feature_3, '"', '""') || '"' else categorical_feature_3 end, '')
         else coalesce(clicked::varchar, '') || chr(9) || coalesce(int_feature_1::varchar, '') || chr(9)
              || coalesce(case when regexp_matches(categorical_feature_2, '[\t"\r\n]') then '"' || replace(categorical_feature_2, '"', '""') || '"' else categorical_feature_2 end, '') || chr(9) || coalesce(case when regexp_matches(categorical_feature_3, '[\t"\r\n]') then '"' || replace(categorical_feature_3, '"', '""') || '"' else categorical_feature_3 end, '')
    end as text
from ad_examples
