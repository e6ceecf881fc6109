"""Example site names from which the URL filter learns, their words separated by hyphens."""

# Names of sites whose pages are of no use as training text.
UNWANTED = """
cheap-pills online-pharmacy-discount buy-viagra-online weight-loss-pills diet-pills-store generic-meds-shop
free-bets sports-betting-tips online-casino-bonus poker-bonus slots-jackpot casino-free-spins lucky-bets
adult-videos adult-chat adult-dating live-sex-cams porn-tube hot-xxx-movies nude-girls-cams escort-girls
spam-farm link-farm seo-backlinks-cheap buy-followers-cheap bulk-email-spam traffic-exchange-spam
payday-loans-fast instant-cash-loans get-rich-quick easy-money-online crypto-doubler forex-signals-profit
replica-watches cheap-replica-handbags fake-diploma popup-ads click-ads-network essay-writing-cheap
free-ringtones warez-downloads cracked-software-keygen torrent-warez free-iphone-winner prize-winner-claim hot-deals-coupons
""".split()

# Names of ordinary sites.
ORDINARY = """
city-news daily-news morning-post science-journal nature-magazine history-museum art-gallery public-library
university-press open-source-software python-docs web-developer-guide data-science-notes math-lectures
cooking-recipes garden-plants farm-shop organic-farm travel-guide hiking-trails mountain-weather local-weather
health-clinic medical-research children-hospital family-doctor sports-club football-results chess-club
book-reviews film-reviews music-school piano-lessons language-school translation-services legal-advice
tax-office town-council national-park bird-watching photo-archive video-lectures online-courses free-software
used-cars bike-repair home-insurance savings-bank phone-support chat-forum email-help movie-theatre
""".split()
