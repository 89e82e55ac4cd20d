SELECT log_row, seller_id, sent_at + INTERVAL 48 HOUR AS suspension_at, sent_at + INTERVAL 120 HOUR AS appeal_by,
       coalesce(strftime({{tokyo: suspension_at}}, '%Y年%m月%d日'), '') AS suspension_date,
       coalesce(strftime({{tokyo: appeal_by}}, '%Y年%m月%d日'), '') AS appeal_deadline
FROM suspension_log
