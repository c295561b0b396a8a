-- The tokens in each installed-app list, repeated and empty ones included.
SELECT uid, len(string_split(appid, '#'))::INT AS installed_app_cnt FROM user_app_actived
