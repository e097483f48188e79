-- The listed activity codes, as one list.
SELECT ['5211701', '5211702', '5211799', '5250801', '5250802', '5250803', '5250804', '5310501', '5320201', '5320202',
        '4930201'] AS codes
