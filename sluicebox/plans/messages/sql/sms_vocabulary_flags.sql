WITH shares AS {{sms_term_shares}}
SELECT
    msg_id, messages.label,
    count(uses.token) = count(spam.token) AS all_in_spam,
    count(uses.token) = count(ham.token) AS all_in_ham,
    coalesce(max(ham.token_share), 0) AS max_ham_share,
    max_ham_share <= 0.3 AS all_rare
FROM {{sms_dedupe_encode}} AS messages
LEFT JOIN {{message_tokens}} AS uses USING (msg_id)
LEFT JOIN shares AS ham ON ham.token = uses.token AND ham.label = 0
LEFT JOIN shares AS spam ON spam.token = uses.token AND spam.label = 1
GROUP BY msg_id, messages.label
