SELECT DISTINCT user_id, group_id,
       md5(coalesce(length(user_id::TEXT) || ':' || user_id, '-')) AS hk_user,
       md5(length(group_id::TEXT) || ':' || group_id) AS hk_group,
       md5('32:' || hk_user || '32:' || hk_group) AS hk_link,
       ('0x' || hk_link[:15])::BIGINT AS hk_link_bigint
FROM group_log
